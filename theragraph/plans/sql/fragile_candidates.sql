SELECT disease_id, compound_id
FROM (
    SELECT disease_id, compound_id, count(*) > 1 AS disputed
    FROM regulation_paths WHERE NOT known_drug
    GROUP BY disease_id, anatomy_id, gene_id, compound_id HAVING bool_or(opposing)
)
GROUP BY disease_id, compound_id HAVING bool_and(disputed)

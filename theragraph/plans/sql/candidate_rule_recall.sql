WITH known AS (SELECT disease_id, count(*) AS drugs FROM treatments GROUP BY ALL),
found AS (
    SELECT disease_id, count(DISTINCT compound_id) AS n, count(DISTINCT compound_id) FILTER (known_drug) AS hits
    FROM regulation_paths WHERE opposing GROUP BY ALL
)
SELECT disease_id, coalesce(drugs, 0) AS known_drugs, coalesce(n, 0) AS opposing_compounds,
    coalesce(hits, 0) AS recovered, recovered / drugs AS rule_recall, recovered / n AS rule_precision
FROM diseases LEFT JOIN known USING (disease_id) LEFT JOIN found USING (disease_id)

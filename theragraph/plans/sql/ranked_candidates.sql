WITH balance AS (
    SELECT disease_id, compound_id,
        count(DISTINCT gene_id) FILTER (opposing) AS opposing_genes,
        count(DISTINCT gene_id) FILTER (NOT opposing) AS agreeing_genes,
        opposing_genes - agreeing_genes AS score
    FROM regulation_paths WHERE NOT known_drug GROUP BY disease_id, compound_id HAVING opposing_genes > 0
)
SELECT disease_id,
    (row_number() OVER (PARTITION BY disease_id ORDER BY score DESC, opposing_genes DESC, compound_id))::INT AS rank,
    compound_id, opposing_genes, agreeing_genes, score
FROM balance QUALIFY rank <= 10

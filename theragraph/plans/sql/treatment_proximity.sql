WITH one AS (SELECT DISTINCT disease_id, dst AS gene_id FROM genes_of_diseases JOIN interactions ON src = gene_id),
two AS (SELECT DISTINCT disease_id, dst AS gene_id FROM one JOIN interactions ON src = gene_id),
distances AS (
    SELECT disease_id, gene_id, min(steps) AS steps
    FROM (SELECT *, 0 AS steps FROM genes_of_diseases UNION ALL SELECT *, 1 FROM one UNION ALL SELECT *, 2 FROM two)
    GROUP BY ALL
)
SELECT compound_id, disease_id, count(*) FILTER (steps = 0) AS at_0, count(*) FILTER (steps = 1) AS at_1,
    count(*) FILTER (steps = 2) AS at_2, count(gene_id) FILTER (steps IS NULL) AS farther
FROM treatments LEFT JOIN bindings USING (compound_id) LEFT JOIN distances USING (disease_id, gene_id)
GROUP BY ALL

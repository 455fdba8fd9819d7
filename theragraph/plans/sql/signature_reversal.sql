WITH d AS (
    SELECT disease_id, gene_id, min(disease_code) = 'DuG' AS up, count(*) OVER (PARTITION BY disease_id) AS size
    FROM coded_disease_genes WHERE disease_code <> 'DaG' GROUP BY disease_id, gene_id HAVING count(*) = 1
),
c AS (
    SELECT compound_id, gene_id, min(compound_code) = 'CuG' AS up, count(*) OVER (PARTITION BY compound_id) AS size
    FROM compound_genes WHERE compound_code <> 'CbG' GROUP BY compound_id, gene_id HAVING count(*) = 1
)
SELECT disease_id, compound_id,
    count(*) FILTER (d.up <> c.up) AS reversed_genes, count(*) FILTER (d.up = c.up) AS mimicked_genes,
    (reversed_genes - mimicked_genes) / sqrt(d.size * c.size) AS score, known IS NOT NULL AS known_drug
FROM d JOIN c USING (gene_id) LEFT JOIN (SELECT *, true AS known FROM treatments) USING (compound_id, disease_id)
GROUP BY disease_id, compound_id, d.size, c.size, known HAVING count(*) >= 2

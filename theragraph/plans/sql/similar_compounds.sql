WITH members AS (
    SELECT compound_id, gene_id, count(*) OVER (PARTITION BY compound_id) AS size
    FROM compound_genes GROUP BY compound_id, gene_id
)
SELECT a.compound_id AS compound_a, b.compound_id AS compound_b, count(*) AS shared_genes,
    shared_genes / (a.size + b.size - shared_genes) AS jaccard
FROM members a JOIN members b USING (gene_id) WHERE a.compound_id < b.compound_id
GROUP BY 1, 2, a.size, b.size HAVING shared_genes >= 3 AND jaccard >= 0.5

WITH b AS (
    SELECT *, count(*) OVER (PARTITION BY compound_id) * count(*) OVER (PARTITION BY gene_id) AS product FROM bindings
),
a AS (
    SELECT *, count(*) OVER (PARTITION BY disease_id) * count(*) OVER (PARTITION BY gene_id) AS product
    FROM coded_disease_genes WHERE disease_code = 'DaG'
)
SELECT compound_id, disease_id, count(*) AS path_count, sum(pow(a.product * b.product, -0.4)) AS weighted_count
FROM b JOIN a USING (gene_id) GROUP BY ALL

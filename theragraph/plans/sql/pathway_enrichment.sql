WITH members AS (
    SELECT source AS gene_id, target AS pathway_id, count(*) OVER (PARTITION BY target) AS m,
        count(DISTINCT source) OVER () AS total, count(DISTINCT target) OVER () AS pathways
    FROM typed_edges WHERE ends = 'Gene>Pathway' AND metaedge = 'GmP'
),
drawn AS (
    SELECT *, count(*) OVER (PARTITION BY disease_id) AS n FROM genes_of_diseases SEMI JOIN members USING (gene_id)
),
shared AS (
    SELECT disease_id, pathway_id, n, m, total, pathways, count(*) AS k
    FROM drawn JOIN members USING (gene_id) GROUP BY ALL HAVING k >= 2
)
SELECT disease_id, pathway_id, k AS shared_genes, n AS disease_genes, m AS pathway_genes,
    greatest(1e-300, least(1, sum(exp(
        lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1)
        + lgamma(total - m + 1) - lgamma(n - i + 1) - lgamma(total - m - n + i + 1)
        - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1)
    )))) AS p_value,
    least(1, p_value * pathways) AS adjusted_p
FROM (SELECT *, unnest(range(k, least(n, m) + 1)) AS i FROM shared)
GROUP BY disease_id, pathway_id, k, n, m, pathways

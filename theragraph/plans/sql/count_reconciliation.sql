WITH checked_genes AS (SELECT compound_id, count(DISTINCT gene_id) AS g FROM compound_genes GROUP BY ALL),
checked_diseases AS (SELECT compound_id, count(*) AS d FROM treatments GROUP BY ALL)
SELECT compound_id, compound_id IN (SELECT compound_id FROM compounds) AS has_node, gene_count, disease_count,
    coalesce(g, 0) AS graph_gene_count, coalesce(d, 0) AS graph_disease_count
FROM compound_degrees LEFT JOIN checked_genes USING (compound_id) LEFT JOIN checked_diseases USING (compound_id)
WHERE gene_count <> graph_gene_count OR disease_count <> graph_disease_count

SELECT disease_id, count(DISTINCT gene_id) AS gene_count, count(DISTINCT gene_id) FILTER (binders > 0) AS bound_genes,
    count(DISTINCT compound_id) AS compound_count,
    first(gene_id ORDER BY binders DESC, gene_id) FILTER (binders > 0) AS best_gene
FROM (SELECT disease_id FROM diseases EXCEPT SELECT disease_id FROM treatments)
LEFT JOIN genes_of_diseases USING (disease_id)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY gene_id) AS binders FROM bindings) USING (gene_id)
GROUP BY disease_id

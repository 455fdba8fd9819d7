WITH RECURSIVE reached(gene_id, hops, nearest_target) USING KEY (gene_id) AS (
    SELECT DISTINCT gene_id, 0, gene_id FROM bindings
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_target)
    FROM reached JOIN interactions ON src = gene_id ANTI JOIN recurring.reached r ON r.gene_id = dst
    GROUP BY dst
)
SELECT * FROM genes LEFT JOIN reached USING (gene_id)

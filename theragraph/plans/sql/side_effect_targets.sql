WITH joined AS (
    SELECT gene_id, target AS side_effect_id, count(DISTINCT compound_id) OVER () AS population,
        count(DISTINCT compound_id) OVER (PARTITION BY gene_id) AS binder_count,
        count(DISTINCT compound_id) OVER (PARTITION BY target) AS effect_count
    FROM bindings JOIN typed_edges ON source = compound_id
    WHERE ends = 'Compound>Side Effect' AND metaedge = 'CcSE'
)
SELECT gene_id, side_effect_id, count(*) AS both_count, binder_count, effect_count,
    both_count * population / (binder_count * effect_count) AS lift
FROM joined GROUP BY gene_id, side_effect_id, binder_count, effect_count, population HAVING both_count >= 3

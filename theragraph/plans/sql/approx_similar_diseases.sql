WITH members AS (
    SELECT source, target, count(*) OVER (PARTITION BY source) AS size
    FROM graph_edges JOIN diseases ON disease_id = source
    WHERE metaedge IN ('DuG', 'DdG', 'DaG', 'DlA', 'DhS') GROUP BY source, target QUALIFY size >= 5
)
SELECT a.source AS disease_a, b.source AS disease_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (target) WHERE a.source < b.source
GROUP BY 1, 2, a.size, b.size HAVING jaccard >= 0.5

SELECT s.kind AS source_kind, e.metaedge, t.kind AS target_kind, count(*) AS edge_count,
    count(DISTINCT source) AS source_count, count(DISTINCT target) AS target_count, d.metaedge IS NOT NULL AS declared
FROM graph_edges e
JOIN entities s ON s.id = source
JOIN entities t ON t.id = target
LEFT JOIN edge_types d ON d.metaedge = e.metaedge AND d.source_kind = s.kind AND d.target_kind = t.kind
GROUP BY ALL

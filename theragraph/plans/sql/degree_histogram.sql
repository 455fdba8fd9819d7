SELECT metaedge, direction, degree, count(*) AS node_count,
    (sum(count(*)) OVER (PARTITION BY metaedge, direction ORDER BY degree DESC))::BIGINT AS nodes_at_least
FROM (
    SELECT metaedge, 'out' AS direction, count(*) AS degree FROM graph_edges GROUP BY metaedge, source
    UNION ALL SELECT metaedge, 'in', count(*) FROM graph_edges GROUP BY metaedge, target
)
GROUP BY metaedge, direction, degree

WITH events AS (
    SELECT min(load_no) AS load_no, 'node' AS event FROM node_rows GROUP BY label, id
    UNION ALL SELECT min(load_no), 'edge' FROM judged_edge_rows WHERE accepted GROUP BY source, metaedge, target
    UNION ALL SELECT load_no, if(accepted, 'none', 'rejection') FROM judged_edge_rows
    UNION ALL SELECT load_no, 'none' FROM node_updates
    UNION ALL SELECT 0, 'none'
)
SELECT load_no,
    count(*) FILTER (event = 'node') AS nodes_added,
    count(*) FILTER (event = 'edge') AS edges_added,
    count(*) FILTER (event = 'rejection') AS edge_rows_rejected,
    (sum(nodes_added) OVER (ORDER BY load_no))::BIGINT AS total_nodes,
    (sum(edges_added) OVER (ORDER BY load_no))::BIGINT AS total_edges
FROM events GROUP BY load_no

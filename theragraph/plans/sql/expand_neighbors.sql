SELECT start_id, direction, metaedge, id AS neighbor_id, label AS neighbor_label, name AS neighbor_name
FROM (
    SELECT source AS start_id, 'out' AS direction, metaedge, target AS id FROM graph_edges
    UNION ALL SELECT target, 'in', metaedge, source FROM graph_edges
)
JOIN graph_nodes USING (id)
WHERE start_id IN (SELECT argument FROM requests WHERE command IN ('profile', 'candidates') AND argument <> '')

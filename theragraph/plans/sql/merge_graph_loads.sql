SELECT 'node' AS element, label AS category, id, '' AS target,
    last(name ORDER BY load_no, ord) AS name, min(load_no) AS first_load
FROM node_rows GROUP BY label, id
UNION ALL
SELECT 'edge', metaedge, source, target, NULL, min(load_no)
FROM judged_edge_rows WHERE accepted GROUP BY metaedge, source, target

SELECT 'node' AS element, label AS category, id, '' AS target, name FROM graph_nodes
UNION ALL
SELECT 'edge', metaedge, source, target, NULL FROM graph_edges

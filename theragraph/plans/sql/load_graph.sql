SELECT 'node' AS element, coalesce(label, 'Other') AS category, id, '' AS target, last(name ORDER BY place) AS name
FROM file_nodes LEFT JOIN labels ON label = kind
GROUP BY ALL
UNION
SELECT 'edge', metaedge, source, target, NULL
FROM file_edges
WHERE metaedge <> '' AND source IN (SELECT id FROM file_nodes) AND target IN (SELECT id FROM file_nodes)

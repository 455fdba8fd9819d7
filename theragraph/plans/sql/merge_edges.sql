SELECT source, metaedge, target, least(min(load_no), 1) AS first_load
FROM edge_rows
WHERE metaedge <> '' AND source IN (SELECT id FROM raw_nodes) AND target IN (SELECT id FROM raw_nodes)
GROUP BY ALL

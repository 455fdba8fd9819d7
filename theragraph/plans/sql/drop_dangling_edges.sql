SELECT * FROM raw_edges WHERE source IN (SELECT id FROM raw_nodes) AND target IN (SELECT id FROM raw_nodes)

SELECT id, name, kind FROM raw_nodes WHERE id IS NOT NULL QUALIFY ord = max(ord) OVER (PARTITION BY id)

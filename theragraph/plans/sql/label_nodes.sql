SELECT n.*, coalesce(label, 'Other') AS label FROM raw_nodes n LEFT JOIN labels ON label = kind

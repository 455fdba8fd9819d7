SELECT ord, id, name FROM raw_nodes WHERE kind = 'Disease'

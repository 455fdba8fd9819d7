SELECT * FROM raw_edges WHERE starts_with(source, 'Compound::')

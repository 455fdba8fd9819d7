SELECT disease_id, list_name, (row_number() OVER (PARTITION BY disease_id, list_name ORDER BY seen))::INT AS position,
    id AS neighbor_id, name AS neighbor_name, relation
FROM edition_entries
WHERE NOT all_nodes AND NOT all_edges AND disease_id IN (SELECT id FROM entities WHERE kind = 'Disease')

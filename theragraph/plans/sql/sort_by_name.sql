SELECT id, name, (row_number() OVER (ORDER BY name NULLS LAST, id))::INT AS position FROM kinds WHERE kind = 'Compound'

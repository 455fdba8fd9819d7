SELECT id AS disease_id, name, count(*) AS request_count
FROM entities JOIN requests ON argument = name
WHERE kind = 'Disease' AND command = 'name' AND argument <> '' GROUP BY ALL

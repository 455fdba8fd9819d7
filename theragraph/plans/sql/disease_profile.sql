SELECT disease_id, name AS disease_name, drugs, genes, anatomies
FROM profile_texts
WHERE disease_id IN (SELECT argument FROM requests WHERE command = 'profile' AND argument <> '')

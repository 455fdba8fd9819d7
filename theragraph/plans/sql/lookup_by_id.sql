SELECT * FROM profiles WHERE disease_id IN (SELECT argument FROM requests WHERE command = 'profile' AND argument <> '')

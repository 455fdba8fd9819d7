SELECT disease_id, coalesce(place, 1) AS line_no,
    coalesce('- ' || compound_id || ': ' || coalesce(compound_name, ''), 'No new candidate compounds found.') AS line
FROM (SELECT DISTINCT argument AS disease_id FROM requests WHERE command = 'candidates' AND argument <> '')
LEFT JOIN candidates USING (disease_id)

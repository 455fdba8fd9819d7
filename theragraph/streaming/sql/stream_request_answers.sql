SELECT request_id,
    if(coalesce(argument, '') = '', 'blank', if(disease_id IS NULL, 'not_found', 'found')) AS status,
    name AS disease_name, len(drugs) AS drug_count, len(genes) AS gene_count, len(anatomies) AS anatomy_count
FROM requests LEFT JOIN profiles ON disease_id = nullif(argument, '')
WHERE command = 'profile'

SELECT disease_id,
    CASE
        WHEN a.name IS NULL THEN 'added'
        WHEN b.name IS NULL THEN 'removed'
        WHEN a.name = b.name AND a.drugs = b.drugs AND a.genes = b.genes AND a.anatomies = b.anatomies THEN 'same'
        ELSE 'changed'
    END AS status,
    b.name, len(b.drugs) AS drug_count, len(b.genes) AS gene_count, len(b.anatomies) AS anatomy_count
FROM profiles a FULL JOIN (SELECT * FROM edition_profiles WHERE all_nodes) b USING (disease_id)

WITH RECURSIVE subtypes AS (SELECT source, target FROM typed_edges WHERE ends = 'Disease>Disease' AND metaedge = 'DsD'),
kin(head, disease_id, hops) USING KEY (head, disease_id) AS (
    SELECT disease_id, disease_id, 0 FROM diseases
    UNION ALL
    SELECT DISTINCT k.head, source, k.hops + 1
    FROM kin k JOIN subtypes ON target = k.disease_id
    ANTI JOIN recurring.kin r ON r.head = k.head AND r.disease_id = source
),
drugs AS (SELECT head, count(DISTINCT compound_id) AS d FROM kin JOIN treatments USING (disease_id) GROUP BY head),
reached AS (SELECT head, count(DISTINCT gene_id) AS g FROM kin JOIN genes_of_diseases USING (disease_id) GROUP BY head)
SELECT head AS disease_id, count(*) - 1 AS subtype_count, max(hops) AS depth,
    coalesce(d, 0) AS drug_count, coalesce(g, 0) AS gene_count
FROM kin LEFT JOIN drugs USING (head) LEFT JOIN reached USING (head) GROUP BY head, d, g

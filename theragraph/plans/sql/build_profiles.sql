WITH nodes AS (
    SELECT id, last(name ORDER BY place) AS name, last(kind ORDER BY place) AS kind FROM file_nodes GROUP BY id
),
ties AS (
    SELECT metaedge, metaedge IN ('CtD', 'CpD') AS is_drug,
        if(is_drug, target, source) AS disease_id, if(is_drug, source, target) AS id, min(place) AS seen
    FROM file_edges GROUP BY source, metaedge, target
),
entries AS (SELECT *, {id: id, name: name, relation: metaedge} AS entry FROM ties JOIN nodes USING (id))
SELECT d.id AS disease_id, d.name,
    coalesce(list(entry ORDER BY seen) FILTER (is_drug), []) AS drugs,
    coalesce(list(entry ORDER BY seen) FILTER (metaedge IN ('DuG', 'DdG', 'DaG')), []) AS genes,
    coalesce(list({id: e.id, name: e.name} ORDER BY seen) FILTER (metaedge = 'DlA'), []) AS anatomies
FROM nodes d LEFT JOIN entries e ON e.disease_id = d.id
WHERE d.kind = 'Disease' GROUP BY d.id, d.name

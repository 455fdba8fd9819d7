WITH entries AS (
    SELECT source, metaedge, id, name, {id: id, name: name, relation: metaedge} AS entry, min(ord) AS seen
    FROM raw_edges JOIN entities ON id = target GROUP BY ALL
)
SELECT c.id AS compound_id, c.name,
    coalesce(list(entry ORDER BY seen) FILTER (metaedge IN ('CtD', 'CpD')), []) AS diseases,
    coalesce(list(entry ORDER BY seen) FILTER (metaedge IN ('CbG', 'CuG', 'CdG')), []) AS genes,
    coalesce(list({id: e.id, name: e.name} ORDER BY seen) FILTER (metaedge = 'CcSE'), []) AS side_effects
FROM entities c LEFT JOIN entries e ON e.source = c.id
WHERE c.kind = 'Compound' GROUP BY c.id, c.name

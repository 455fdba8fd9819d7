SELECT source, e.metaedge, target,
    CASE
        WHEN source_kind IS NULL THEN 'unknown_code'
        WHEN rs.id IS NOT NULL AND rt.id IS NOT NULL THEN 'reversed'
        WHEN s.id IS NULL AND t.id IS NULL THEN 'wrong_both'
        WHEN s.id IS NULL THEN 'wrong_source'
        ELSE 'wrong_target'
    END AS problem
FROM graph_edges e
LEFT JOIN edge_types USING (metaedge)
LEFT JOIN kinds s ON s.id = source AND s.kind = source_kind
LEFT JOIN kinds t ON t.id = target AND t.kind = target_kind
LEFT JOIN kinds rs ON rs.id = source AND rs.kind = target_kind
LEFT JOIN kinds rt ON rt.id = target AND rt.kind = source_kind
WHERE s.id IS NULL OR t.id IS NULL

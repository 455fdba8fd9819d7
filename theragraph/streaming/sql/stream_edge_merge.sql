SELECT source, metaedge, target, min(e.load_no) AS first_load,
    if(s.load_no + t.load_no IS NULL, 'waiting', 'stored') AS status,
    if(status = 'stored', greatest(first_load, s.load_no, t.load_no), NULL) AS ready_load
FROM edge_updates e LEFT JOIN id_arrivals s ON s.id = source LEFT JOIN id_arrivals t ON t.id = target
WHERE source IS NOT NULL AND target IS NOT NULL AND metaedge <> ''
GROUP BY source, metaedge, target, s.load_no, t.load_no

SELECT ord, source, metaedge, target,
    CASE
        WHEN coalesce(metaedge, '') = '' THEN 'no_code'
        WHEN s.id IS NULL AND t.id IS NULL THEN 'both_missing'
        WHEN s.id IS NULL THEN 'source_missing'
        WHEN t.id IS NULL THEN 'target_missing'
        WHEN ord > min(ord) OVER (PARTITION BY source, metaedge, target) THEN 'duplicate'
    END AS reason
FROM raw_edges LEFT JOIN entities s ON s.id = source LEFT JOIN entities t ON t.id = target
QUALIFY reason IS NOT NULL

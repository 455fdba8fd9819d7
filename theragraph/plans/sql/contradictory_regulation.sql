SELECT CASE metaedge[1] WHEN 'A' THEN 'Anatomy' WHEN 'C' THEN 'Compound' ELSE 'Disease' END AS family, source, target,
    count(*) FILTER (metaedge[2] = 'u') AS up_rows, count(*) FILTER (metaedge[2] = 'd') AS down_rows,
    last(metaedge ORDER BY ord) AS last_code
FROM raw_edges
WHERE metaedge IN ('AuG', 'AdG', 'CuG', 'CdG', 'DuG', 'DdG') AND source IS NOT NULL AND target IS NOT NULL
GROUP BY 1, 2, 3 HAVING up_rows > 0 AND down_rows > 0

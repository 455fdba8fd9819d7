SELECT source, metaedge, target, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM file_edges WHERE NOT is_header AND '' NOT IN (source, metaedge, target) GROUP BY ALL

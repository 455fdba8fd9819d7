SELECT file_name, fields[1] AS source, fields[2] AS metaedge, fields[3] AS target
FROM plain_fields WHERE content = 'edges' AND len(fields) = 3

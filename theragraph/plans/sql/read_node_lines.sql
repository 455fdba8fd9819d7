SELECT file_name, fields[1] AS id, fields[2] AS name, fields[3] AS kind
FROM plain_fields WHERE content = 'nodes' AND len(fields) >= 3

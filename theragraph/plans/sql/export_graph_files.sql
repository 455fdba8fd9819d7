SELECT content, array_to_string(
    [if(regexp_matches(field, '[\t"\r\n]'), '"' || replace(field, '"', '""') || '"', field) FOR field IN fields], chr(9)
) AS line
FROM (
    SELECT 'nodes' AS content, [id, coalesce(name, ''), label] AS fields FROM graph_nodes
    UNION ALL SELECT 'edges', [source, metaedge, target] FROM graph_edges
)

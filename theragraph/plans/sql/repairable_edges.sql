WITH texts AS (
    SELECT DISTINCT *, translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM (
        SELECT 'id' AS role, id AS text, true AS known FROM entities
        UNION ALL SELECT 'code', metaedge, true FROM edge_types
        UNION ALL SELECT unnest(['id', 'code', 'id']), unnest([source, metaedge, target]), false FROM raw_edges
    )
),
spellings AS (
    SELECT role, text, if(count(*) FILTER (known) OVER alike = 1, min(text) FILTER (known) OVER alike, text) AS spelling
    FROM texts WINDOW alike AS (PARTITION BY role, form) QUALIFY NOT known
),
options AS (
    SELECT DISTINCT e.source AS given_source, e.metaedge AS given_metaedge, e.target AS given_target,
        unnest([s.spelling, t.spelling]) AS source, c.spelling AS metaedge, unnest([t.spelling, s.spelling]) AS target,
        unnest([false, true]) AS swapped
    FROM raw_edges e
    JOIN spellings s ON s.role = 'id' AND s.text = e.source
    JOIN spellings c ON c.role = 'code' AND c.text = e.metaedge
    JOIN spellings t ON t.role = 'id' AND t.text = e.target
),
fitting AS (
    SELECT o.* FROM options o JOIN edge_types USING (metaedge)
    JOIN kinds s ON s.id = source AND s.kind = source_kind
    JOIN kinds t ON t.id = target AND t.kind = target_kind
    QUALIFY swapped = min(swapped) OVER (PARTITION BY given_source, given_metaedge, given_target)
)
SELECT f.*, e.source IS NULL AS is_new
FROM fitting f LEFT JOIN graph_edges e ON e.source = f.source AND e.metaedge = f.metaedge AND e.target = f.target
WHERE [f.source, f.metaedge, f.target] <> [given_source, given_metaedge, given_target]

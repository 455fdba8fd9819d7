WITH RECURSIVE links AS (
    SELECT source AS src, target AS dst FROM graph_edges UNION SELECT target, source FROM graph_edges
),
smallest(id, component_id) USING KEY (id) AS (
    SELECT id, id FROM entities
    UNION ALL
    SELECT dst, min(s.component_id)
    FROM smallest s JOIN links ON src = s.id JOIN recurring.smallest r ON r.id = dst
    WHERE s.component_id < r.component_id GROUP BY dst
)
SELECT id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest

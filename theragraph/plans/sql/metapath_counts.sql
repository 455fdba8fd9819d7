WITH listed AS (SELECT * FROM graph_edges SEMI JOIN edge_types USING (metaedge)),
steps AS (
    SELECT source AS src, metaedge, 'out' AS direction, target AS dst FROM listed
    UNION ALL SELECT target, metaedge, 'in', source FROM listed
)
SELECT a.metaedge AS first_code, a.direction AS first_direction,
    b.metaedge AS second_code, b.direction AS second_direction,
    sum(a.n)::BIGINT AS walk_count, count(DISTINCT a.dst) AS middle_count
FROM (SELECT metaedge, direction, dst, count(*) AS n FROM steps GROUP BY ALL) a JOIN steps b ON b.src = a.dst
GROUP BY ALL

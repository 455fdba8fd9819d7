WITH ends AS (SELECT source AS id, true AS is_source FROM raw_edges UNION ALL SELECT target, false FROM raw_edges),
missing AS (
    SELECT id, count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS target_rows
    FROM ends ANTI JOIN entities USING (id) WHERE id IS NOT NULL GROUP BY id
)
SELECT m.*, load_no AS arrives_in_load, min(e.id) AS suggested_id
FROM missing m
LEFT JOIN id_arrivals a ON a.id = m.id
LEFT JOIN entities e ON translate(trim(e.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = translate(trim(m.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL

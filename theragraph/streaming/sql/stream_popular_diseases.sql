-- A request lies in the window that began in its own quarter of a day, and in the three before.
WITH windowed AS (
    SELECT argument AS disease_id, floor(epoch(requested_at) / 21600)::BIGINT - unnest([0, 1, 2, 3]) AS quarter_no
    FROM requests
    WHERE command IN ('profile', 'candidates') AND requested_at IS NOT NULL AND starts_with(argument, 'Disease::')
)
SELECT make_timestamp(quarter_no * 21600 * 1000000) AS window_start,
    (row_number() OVER (PARTITION BY quarter_no ORDER BY count(*) DESC, disease_id))::INT AS rank,
    disease_id, count(*) AS request_count
FROM windowed GROUP BY quarter_no, disease_id QUALIFY rank <= 5

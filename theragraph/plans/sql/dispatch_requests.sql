WITH results AS (
    SELECT 'profile' AS command, id AS argument FROM entities WHERE kind = 'Disease'
    UNION ALL SELECT 'name', name FROM entities WHERE kind = 'Disease'
    UNION ALL SELECT 'candidates', disease_id FROM candidates
)
SELECT request_id,
    CASE
        WHEN coalesce(command, '') NOT IN ('profile', 'name', 'candidates') THEN 'bad_command'
        WHEN coalesce(argument, '') = '' THEN 'blank'
        WHEN n IS NULL THEN 'empty'
        ELSE 'ok'
    END AS status,
    if(status IN ('ok', 'empty'), coalesce(n, 0), NULL) AS result_count
FROM requests LEFT JOIN (SELECT *, count(*) AS n FROM results GROUP BY ALL) USING (command, argument)

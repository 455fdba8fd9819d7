WITH timed AS (
    SELECT caller_id, command, make_timestamp(epoch_us(requested_at)) AS moment,
        moment > lag(moment) OVER (PARTITION BY caller_id ORDER BY moment) + INTERVAL 30 MINUTE AS opens
    FROM requests WHERE caller_id IS NOT NULL AND requested_at IS NOT NULL
)
SELECT caller_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS request_count,
    count(*) FILTER (command = 'profile') AS profile_requests,
    count(*) FILTER (command = 'candidates') AS candidate_requests
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY caller_id ORDER BY moment) AS session_no FROM timed)
GROUP BY caller_id, session_no

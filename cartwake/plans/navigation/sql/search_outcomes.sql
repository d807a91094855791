WITH steps AS (
    SELECT *, lead(event_type) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS next
    FROM stored_events
)
SELECT
    CAST(event_ts AS DATE) AS day,
    coalesce(device, 'unknown') AS device,
    count(*) AS searches,
    count(*) FILTER (next <> 'search') AS followed,
    count(*) FILTER (next = 'search') AS refined,
    count(*) FILTER (next IS NULL) AS exits,
    count(*) FILTER (next IS NULL) / count(*) AS exit_rate
FROM steps
WHERE event_type = 'search'
GROUP BY 1, 2

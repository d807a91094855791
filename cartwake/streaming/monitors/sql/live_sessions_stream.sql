WITH marked AS (
    SELECT *,
        event_ts > lag(event_ts) OVER (PARTITION BY session_id ORDER BY event_ts)
            + INTERVAL 30 MINUTE AS resumed
    FROM cleaned_events
),
numbered AS (
    SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY session_id ORDER BY event_ts) AS stretch
    FROM marked
)
SELECT
    session_id,
    min(event_ts) AS started_at,
    max(event_ts) AS last_event_at,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(paid) AS revenue,
    max(event_ts) + INTERVAL 30 MINUTE >= (SELECT max(event_ts) FROM cleaned_events) AS is_open
FROM numbered
GROUP BY session_id, stretch

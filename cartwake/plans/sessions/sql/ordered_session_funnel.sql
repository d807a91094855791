WITH stories AS (
    SELECT
        CAST(min(event_ts) AS DATE) AS day,
        coalesce(first(device ORDER BY event_ts, event_id), 'unknown') AS device,
        string_agg(
            CASE event_type
                WHEN 'page_view' THEN 'v' WHEN 'add_to_cart' THEN 'c' WHEN 'purchase' THEN 'p'
            END,
            '' ORDER BY event_ts, event_id
        ) AS story
    FROM stored_events
    GROUP BY session_id
)
SELECT
    day,
    device,
    count(*) AS sessions,
    count(*) FILTER (story LIKE '%v%') AS viewed,
    count(*) FILTER (story LIKE '%v%c%') AS carted,
    count(*) FILTER (story LIKE '%v%c%p%') AS purchased
FROM stories
GROUP BY ALL

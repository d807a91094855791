WITH placed AS (
    SELECT
        page,
        row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS place,
        count(*) OVER (PARTITION BY session_id) AS session_views
    FROM stored_events
    WHERE event_type = 'page_view'
)
SELECT
    page,
    count(*) AS views,
    count(*) FILTER (place = 1) AS entries,
    count(*) FILTER (place = session_views) AS exits,
    count(*) FILTER (session_views = 1) AS bounces,
    bounces / nullif(entries, 0) AS bounce_rate,
    exits / views AS exit_rate
FROM placed
GROUP BY page

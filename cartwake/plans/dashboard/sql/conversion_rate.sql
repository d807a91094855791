WITH counts AS (
    SELECT
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(*) FILTER (event_type = 'page_view') AS views
    FROM stored_events
    WHERE event_ts BETWEEN '2025-09-01' AND '2025-09-15'
)
SELECT coalesce(purchases / nullif(views, 0), 0) AS cvr FROM counts

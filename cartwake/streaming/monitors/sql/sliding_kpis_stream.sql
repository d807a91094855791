WITH copies AS (
    SELECT window_start - to_minutes(unnest(range(15))) AS opening, * FROM cleaned_events
)
SELECT
    opening AS window_start,
    opening + INTERVAL 15 MINUTE AS window_end,
    count(*) AS events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(paid) AS revenue,
    count(DISTINCT session_id) AS sessions,
    if(page_views = 0, 0, purchases / page_views) AS cvr
FROM copies
GROUP BY opening

WITH labelled AS (
    SELECT
        CAST(event_ts AS DATE) AS day,
        coalesce(device, 'unknown') AS device,
        coalesce(country, 'ZZ') AS country,
        coalesce(utm_source, '(none)') AS utm_source,
        session_id, event_type, amount
    FROM stored_events
)
SELECT
    CAST(grouping(day, device, country, utm_source) AS INTEGER) AS level,
    day, device, country, utm_source,
    count(*) AS events,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue,
    if(page_views = 0, 0, purchases / page_views) AS cvr
FROM labelled
GROUP BY CUBE (day, device, country, utm_source)
HAVING count(*) > 0

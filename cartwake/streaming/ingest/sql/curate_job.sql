WITH landed AS (SELECT window_start, count(*) AS events FROM first_deliveries GROUP BY ALL)
SELECT
    window_start,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(paid) AS revenue,
    count(DISTINCT (page, event_type)) AS page_groups,
    count(*) AS page_events,
    count(DISTINCT (coalesce(device, 'unknown'), coalesce(country, 'ZZ'))) AS device_groups,
    count(*) AS device_events,
    coalesce(max(landed.events), 0) AS landed_events
FROM cleaned_events LEFT JOIN landed USING (window_start)
GROUP BY window_start

SELECT
    date_trunc('minute', event_ts) AS window_start,
    date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(if(event_type = 'purchase', amount, 0)) AS revenue
FROM silver_events
GROUP BY ALL

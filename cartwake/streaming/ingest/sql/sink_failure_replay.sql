SELECT unnest(['serving', 'gold', 'feed']) AS sink, *
FROM (
    SELECT
        window_start,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM cleaned_events
    GROUP BY ALL
)

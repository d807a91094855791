WITH both_sides AS (
    SELECT * EXCLUDE (window_end), 'kept' AS action FROM current_funnel
    UNION ALL
    SELECT
        window_start,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        coalesce(sum(cents) FILTER (event_type = 'purchase'), 0) AS revenue,
        'inserted' AS action
    FROM cleaned_events
    GROUP BY window_start
)
SELECT
    window_start,
    CAST(sum(page_views) AS BIGINT) AS page_views,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts,
    CAST(sum(purchases) AS BIGINT) AS purchases,
    sum(revenue) AS revenue,
    if(count(*) = 2, 'updated', min(action)) AS action
FROM both_sides
GROUP BY window_start

WITH first_run AS (
    SELECT max(event_ts) - INTERVAL 2 MINUTE AS cut_off
    FROM cleaned_events
    WHERE broker_ts < TIMESTAMPTZ '2025-09-15 00:00:00+00'
),
marked AS (
    SELECT window_start, event_type, paid, false AS landed
    FROM cleaned_events
    WHERE broker_ts < TIMESTAMPTZ '2025-09-15 00:00:00+00'
        OR coalesce(window_end > (SELECT cut_off FROM first_run), true)
    UNION ALL
    SELECT window_start, NULL, 0, true FROM first_deliveries
)
SELECT
    window_start,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(paid) AS revenue,
    count(*) FILTER (landed) AS landed_events
FROM marked
GROUP BY ALL

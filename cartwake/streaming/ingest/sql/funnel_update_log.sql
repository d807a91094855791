WITH delivered AS (
    SELECT *,
        CASE
            WHEN broker_ts < TIMESTAMPTZ '2025-09-14 23:30:00+00' THEN 1
            WHEN broker_ts < TIMESTAMPTZ '2025-09-15 00:00:00+00' THEN 2
            WHEN broker_ts < TIMESTAMPTZ '2025-09-15 00:30:00+00' THEN 3
            ELSE 4
        END AS delivery
    FROM cleaned_events
),
kept AS (
    SELECT *
    FROM delivered
    QUALIFY coalesce(
        window_end + INTERVAL 2 MINUTE > max(event_ts) OVER (
            ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        true
    )
)
SELECT
    changed.delivery,
    window_start,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(paid) AS revenue
FROM (SELECT DISTINCT delivery, window_start FROM kept) AS changed
JOIN kept USING (window_start)
WHERE kept.delivery <= changed.delivery
GROUP BY ALL

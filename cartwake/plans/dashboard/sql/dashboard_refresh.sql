WITH recent AS (
    SELECT * FROM stored_events WHERE event_ts BETWEEN '2025-09-14 23:45:00' AND '2025-09-15'
),
totals AS (
    SELECT
        CAST(coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS DOUBLE) AS revenue,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT session_id) AS sessions,
        coalesce(purchases / nullif(count(*) FILTER (event_type = 'page_view'), 0), 0) AS cvr
    FROM recent
),
busiest AS (
    SELECT page AS label, count(*) AS events, count(DISTINCT user_id) AS users
    FROM recent
    GROUP BY ALL
    ORDER BY events DESC, label
    LIMIT 10
),
stages AS (
    SELECT window_start AS time, * EXCLUDE (window_start, window_end)
    FROM current_funnel
    WHERE window_start BETWEEN '2025-09-14 23:45:00' AND '2025-09-15'
),
pairs AS (
    SELECT
        device AS label,
        country AS sublabel,
        CAST(sum(event_count) AS DOUBLE) AS events,
        sum(purchases) AS purchases,
        sum(revenue) AS revenue
    FROM current_devices
    WHERE window_start BETWEEN '2025-09-14 23:45:00' AND '2025-09-15'
    GROUP BY ALL
    ORDER BY events DESC, label, sublabel
    LIMIT 20
),
figures AS (
    SELECT 'volume' AS panel, date_trunc('minute', event_ts) AS time, event_type AS label,
        'events' AS measure, CAST(count(*) AS DOUBLE) AS value
    FROM recent
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'totals' AS panel, *
    FROM totals UNPIVOT (value FOR measure IN (revenue, purchases, sessions, cvr))
    UNION ALL BY NAME
    SELECT 'top_pages' AS panel, * FROM busiest UNPIVOT (value FOR measure IN (events, users))
    UNION ALL BY NAME
    SELECT 'funnel' AS panel, *
    FROM stages
    UNPIVOT (value FOR measure IN (page_views, clicks, add_to_carts, purchases, revenue))
    UNION ALL BY NAME
    SELECT 'device_country' AS panel, *
    FROM pairs UNPIVOT (value FOR measure IN (events, purchases, revenue))
    UNION ALL BY NAME
    SELECT 'latency' AS panel, window_start AS time, page AS label,
        'avg_latency_ms' AS measure, avg_latency_ms AS value
    FROM current_pages
    WHERE event_type = 'page_view' AND window_start BETWEEN '2025-09-14 23:45:00' AND '2025-09-15'
)
SELECT
    panel,
    coalesce(time, TIMESTAMPTZ '2025-09-15 00:00:00+00') AS time,
    coalesce(label, '') AS label,
    coalesce(sublabel, '') AS sublabel,
    measure,
    value
FROM figures

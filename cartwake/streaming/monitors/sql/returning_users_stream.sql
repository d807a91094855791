WITH history AS (
    SELECT
        user_id,
        min(event_ts) AS first_seen,
        min(event_ts) FILTER (event_type = 'purchase') AS first_bought
    FROM stored_events
    GROUP BY ALL
)
SELECT
    window_start,
    CASE
        WHEN first_bought < event_ts THEN 'buyer'
        WHEN first_seen < event_ts THEN 'returning'
        ELSE 'new'
    END AS segment,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(paid) AS revenue
FROM cleaned_events LEFT JOIN history USING (user_id)
GROUP BY ALL

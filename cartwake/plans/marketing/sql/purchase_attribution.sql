WITH touch AS (
    SELECT user_id, event_ts, event_id, coalesce(utm_source, '(none)') AS utm_source
    FROM stored_events
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY event_ts, event_id) = 1
),
claim AS (
    SELECT
        touch.event_id,
        purchase.amount,
        row_number() OVER (PARTITION BY purchase.event_id ORDER BY touch.event_ts, touch.event_id)
            AS place,
        count(*) OVER (PARTITION BY purchase.event_id) AS claimants
    FROM stored_events AS purchase
    JOIN touch ON touch.user_id = purchase.user_id
        AND (touch.event_ts, touch.event_id) <= (purchase.event_ts, purchase.event_id)
    WHERE purchase.event_type = 'purchase'
)
SELECT
    utm_source,
    count(DISTINCT event_id) AS touches,
    coalesce(sum(amount) FILTER (place = 1), 0) AS first_touch_revenue,
    coalesce(sum(amount) FILTER (place = claimants), 0) AS last_touch_revenue,
    coalesce(sum(CAST(amount AS DOUBLE) / claimants), 0) AS linear_revenue
FROM touch LEFT JOIN claim USING (event_id)
GROUP BY utm_source

WITH per_session AS (
    SELECT
        CAST(min(event_ts) AS DATE) AS day,
        coalesce(first(utm_source ORDER BY event_ts, event_id), '(none)') AS utm_source,
        count(*) AS events,
        bool_or(event_type = 'purchase') AS bought,
        coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
    FROM stored_events
    GROUP BY session_id
)
SELECT
    day,
    utm_source,
    count(*) AS sessions,
    CAST(sum(events) AS BIGINT) AS events,
    count(*) FILTER (bought) AS buying_sessions,
    sum(revenue) AS revenue,
    buying_sessions / sessions AS session_cvr
FROM per_session
GROUP BY day, utm_source

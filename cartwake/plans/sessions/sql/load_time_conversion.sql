WITH sessions AS (
    SELECT
        first(latency_ms ORDER BY event_ts, event_id)
            FILTER (event_type = 'page_view' AND latency_ms > 0) AS first_load_ms,
        bool_or(event_type = 'purchase') AS bought,
        coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
    FROM stored_events
    GROUP BY session_id
)
SELECT
    list_max([edge FOR edge IN [0, 50, 100, 200, 400, 800, 1600] IF edge <= first_load_ms])
        AS from_ms,
    count(*) AS sessions,
    count(*) FILTER (bought) AS buying_sessions,
    sum(revenue) AS revenue,
    count(*) FILTER (bought) / count(*) AS session_cvr
FROM sessions
WHERE first_load_ms IS NOT NULL
GROUP BY 1

-- The page metrics of the cleaned feed, with exact audiences where the stream has estimates.
SELECT
    window_start,
    window_end,
    page,
    event_type,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions,
    avg(latency_ms) AS avg_latency_ms,
    coalesce(sum(amount), 0) AS total_amount
FROM cleaned_events
GROUP BY ALL

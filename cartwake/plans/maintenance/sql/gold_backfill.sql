SELECT
    date_trunc('minute', event_ts) AS window_start,
    date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
    page,
    event_type,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions,
    avg(latency_ms) AS avg_latency_ms,
    coalesce(sum(amount), 0) AS total_amount
FROM stored_events
GROUP BY ALL

SELECT
    date_trunc('hour', window_start) AS hour_start,
    page,
    event_type,
    count(*) AS minutes,
    CAST(sum(event_count) AS BIGINT) AS event_count,
    sum(avg_latency_ms * event_count)
        / nullif(sum(event_count) FILTER (avg_latency_ms IS NOT NULL), 0) AS avg_latency_ms,
    sum(total_amount) AS total_amount
FROM current_pages
GROUP BY ALL

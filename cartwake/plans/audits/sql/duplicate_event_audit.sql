SELECT
    event_id,
    count(*) AS deliveries,
    count(DISTINCT (event_type, event_ts, user_id, session_id, page, referrer, device, country,
        utm_source, latency_ms, amount)) AS versions,
    min(broker_ts) AS first_seen,
    max(broker_ts) AS last_seen
FROM cleaned_events
GROUP BY event_id
HAVING deliveries > 1

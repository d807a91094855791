SELECT
    event_id, event_type, event_ts, user_id, session_id, page, referrer, device, country,
    utm_source, latency_ms, cents AS amount
FROM first_deliveries

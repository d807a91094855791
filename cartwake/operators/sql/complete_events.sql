-- Messages of either cleaned feed that have all core fields. `paid` is their revenue.
SELECT
    msg_partition, msg_offset, broker_ts, event_id, event_type, event_ts, user_id, session_id,
    topic, page, referrer, device, country, utm_source, latency_ms, amount,
    TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(12, 2)) AS cents,
    if(event_type = 'purchase', coalesce(amount, 0), 0) AS paid,
    date_trunc('minute', event_ts) AS window_start,
    date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end
FROM decoded_payloads
WHERE topic IN ('cleaned', 'fast') AND event_type IS NOT NULL AND violations IN ('', 'event_type')

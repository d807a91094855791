-- Valid raw messages, normalised.
SELECT
    msg_key, raw_json, broker_ts, event_id, event_type, event_ts, user_id, session_id, page,
    referrer,
    lower(coalesce(device, 'unknown')) AS device,
    upper(coalesce(country, 'ZZ')) AS country,
    utm_source,
    coalesce(latency_ms, 0) AS latency_ms,
    coalesce(amount, 0) AS amount
FROM decoded_payloads
WHERE topic = 'raw' AND violations = ''

SELECT
    msg_partition, msg_offset, broker_ts, msg_key, event_id, event_type, ts, event_ts, user_id,
    session_id, page, referrer, device, country, utm_source, latency_ms, amount
FROM decoded_payloads
WHERE topic = 'raw'

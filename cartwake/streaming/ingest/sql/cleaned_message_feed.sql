SELECT
    session_id AS msg_key, event_id, event_type, date_trunc('millisecond', event_ts) AS event_ts,
    user_id, session_id, page, referrer, device, country, utm_source, latency_ms, amount,
    concat_ws(
        ',',
        'amount,cleaned_at,country,device,event_id,event_ts,event_type,latency_ms,page',
        CASE WHEN referrer IS NOT NULL THEN 'referrer' END,
        'session_id,user_id',
        CASE WHEN utm_source IS NOT NULL THEN 'utm_source' END
    ) AS json_fields
FROM silver_events

SELECT * EXCLUDE (ingested_at), false AS is_new FROM stored_events
UNION ALL
SELECT
    event_id, event_type, event_ts, user_id, session_id, page, referrer, device, country,
    utm_source, latency_ms, cents, true
FROM first_deliveries ANTI JOIN stored_events USING (event_id)

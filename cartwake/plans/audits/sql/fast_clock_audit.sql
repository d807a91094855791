SELECT
    session_id,
    count(*) AS early_events,
    max(epoch_us(event_ts) - epoch_us(broker_ts)) // 1000000 AS lead_seconds,
    min(broker_ts) AS first_seen,
    max(event_ts) - INTERVAL 2 MINUTE AS closes_until
FROM complete_events
WHERE topic = 'fast' AND event_ts > broker_ts + INTERVAL 2 MINUTE
GROUP BY session_id

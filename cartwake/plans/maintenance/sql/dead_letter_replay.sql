WITH owners AS (
    SELECT session_id, min(user_id) AS owner
    FROM stored_events
    GROUP BY session_id
    HAVING count(DISTINCT user_id) = 1
)
SELECT
    event_id,
    event_type,
    coalesce(letter.event_ts, broker_ts) AS event_ts,
    coalesce(letter.user_id, owner) AS user_id,
    session_id,
    page,
    referrer,
    lower(coalesce(device, 'unknown')) AS device,
    upper(coalesce(country, 'ZZ')) AS country,
    utm_source,
    coalesce(latency_ms, 0) AS latency_ms,
    coalesce(amount, 0) AS amount,
    letter.event_ts IS NULL AS time_repaired,
    letter.user_id IS NULL AS user_repaired
FROM decoded_payloads AS letter
LEFT JOIN owners USING (session_id)
WHERE topic = 'dead'
    AND violations IN ('', 'ts', 'user_id', 'ts,user_id')
    AND coalesce(letter.user_id, owner) IS NOT NULL
    AND event_id NOT IN (SELECT event_id FROM stored_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, msg_partition, msg_offset) = 1

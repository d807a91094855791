SELECT
    date_trunc('minute', broker_ts) AS window_start,
    count(*) AS messages,
    count(*) FILTER (violations <> '') AS rejected,
    count(*) FILTER (violations <> '') / count(*) AS reject_rate,
    count(*) FILTER (event_id IS NULL) AS bad_event_id,
    count(*) FILTER (contains(violations, 'event_type')) AS bad_event_type,
    count(*) FILTER (event_ts IS NULL) AS bad_ts,
    count(*) FILTER (user_id IS NULL) AS bad_user_id,
    count(*) FILTER (session_id IS NULL) AS bad_session_id,
    count(*) FILTER (page IS NULL) AS bad_page
FROM decoded_payloads
WHERE topic = 'raw'
GROUP BY ALL

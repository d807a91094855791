WITH texts AS (
    SELECT 'raw_messages' AS table_name, broker_ts, msg_key, decode(msg_value) AS text
    FROM raw_messages
    UNION ALL
    SELECT 'cleaned_messages', broker_ts, msg_key, decode(msg_value) FROM cleaned_messages
    UNION ALL
    SELECT 'dead_letters', broker_ts, msg_key, try_cast(decode(msg_value) AS JSON) ->> 'raw_json'
    FROM dead_letters
), identified AS (
    SELECT
        table_name,
        broker_ts::DATE AS day,
        body ->> 'user_id' AS user_id,
        body ->> 'session_id' AS session_id,
        decode(msg_key) AS key,
        table_name = 'raw_messages' AND (body -> 'consent')::VARCHAR = 'false' AS refuses
    FROM (SELECT *, try_cast(text AS JSON) AS body FROM texts)
    UNION ALL
    SELECT 'stored_events', event_ts::DATE, user_id, session_id, NULL, false FROM stored_events
), users AS (
    SELECT user_id FROM identified WHERE refuses AND user_id <> ''
), sessions AS (
    SELECT session_id FROM identified WHERE user_id IN (FROM users) AND session_id <> ''
), judged AS (
    SELECT
        *,
        coalesce(
            CASE
                WHEN user_id IS NOT NULL THEN user_id IN (FROM users)
                ELSE session_id IN (FROM sessions) OR key IN (FROM sessions)
            END,
            false
        ) AS erased
    FROM identified
)
SELECT
    table_name,
    day,
    count(*) FILTER (erased) AS erased_rows,
    count(*) FILTER (NOT erased) AS kept_rows,
    count(DISTINCT user_id) FILTER (NOT erased) AS kept_users
FROM judged
GROUP BY ALL

-- The payloads of all the feeds as typed columns. A dead letter stands for the payload it quotes.
WITH texts AS (
    SELECT 'raw' AS topic, *, decode(msg_value) AS raw_json FROM raw_messages
    UNION ALL
    SELECT 'cleaned', *, decode(msg_value) FROM cleaned_messages
    UNION ALL
    SELECT 'fast', *, decode(msg_value) FROM fast_clock_messages
    UNION ALL
    SELECT 'dead', *, TRY_CAST(decode(msg_value) AS JSON) ->> 'raw_json' FROM dead_letters
),
objects AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS payload
    FROM (SELECT *, TRY_CAST(raw_json AS JSON) AS parsed FROM texts)
),
fields AS (
    SELECT
        topic, msg_partition, msg_offset, broker_ts, decode(msg_key) AS msg_key, raw_json, payload,
        payload ->> 'event_id' AS event_id,
        payload ->> 'event_type' AS event_type,
        if(topic IN ('cleaned', 'fast'), payload ->> 'event_ts', payload ->> 'ts') AS ts,
        payload ->> 'user_id' AS user_id,
        payload ->> 'session_id' AS session_id,
        payload ->> 'page' AS page,
        payload ->> 'referrer' AS referrer,
        payload ->> 'device' AS device,
        payload ->> 'country' AS country,
        payload ->> 'utm_source' AS utm_source,
        CASE WHEN json_type(payload, 'latency_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(payload ->> 'latency_ms' AS INTEGER) END AS latency_ms,
        CASE WHEN json_type(payload, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(payload ->> 'amount' AS DOUBLE) END AS amount
    FROM objects
),
timed AS (
    SELECT *,
        CASE WHEN regexp_matches(ts, '^\d{4}-\d\d-\d\d([T ]\d\d:\d\d|$)')
            THEN TRY_CAST(ts AS TIMESTAMPTZ) END AS event_ts
    FROM fields
)
SELECT *,
    concat_ws(
        ',',
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN coalesce(event_type, '')
            NOT IN ('page_view', 'click', 'add_to_cart', 'purchase', 'search')
            THEN 'event_type' END,
        CASE WHEN event_ts IS NULL THEN 'ts' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN session_id IS NULL THEN 'session_id' END,
        CASE WHEN page IS NULL THEN 'page' END
    ) AS violations
FROM timed

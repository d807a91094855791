WITH objects AS (
    SELECT
        broker_ts,
        payload,
        ['event_id', 'event_type', 'ts', 'user_id', 'session_id', 'page', 'referrer', 'device',
            'country', 'utm_source', 'latency_ms', 'amount'] AS expected
    FROM decoded_payloads
    WHERE topic = 'raw' AND payload IS NOT NULL
),
named AS (SELECT *, unnest(list_distinct(json_keys(payload) || expected)) AS field FROM objects)
SELECT
    field,
    CASE coalesce(json_type(payload, '/' || replace(replace(field, '~', '~0'), '/', '~1')), '')
        WHEN '' THEN 'absent'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    list_contains(expected, field) AS known,
    count(*) AS messages,
    min(broker_ts) AS first_seen,
    max(broker_ts) AS last_seen
FROM named
GROUP BY ALL

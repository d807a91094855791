WITH valid AS (
    SELECT * FROM decoded_payloads WHERE topic = 'raw' AND violations = ''
), stored AS (
    SELECT 'silver' AS table_name, * FROM valid
    UNION ALL
    SELECT 'events', * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY broker_ts, msg_partition, msg_offset
    ) = 1
)
SELECT
    after_delivery,
    table_name,
    date_trunc('hour', event_ts) AS hour_start,
    count(*) AS stored_rows,
    count(DISTINCT event_id) AS event_ids,
    coalesce(sum(latency_ms), 0)::BIGINT AS latency_sum,
    ceil(count(*) / 1000000)::BIGINT AS files
FROM stored
JOIN (VALUES (6), (12)) AS compactions (after_delivery)
    ON after_delivery = 12 OR broker_ts < TIMESTAMPTZ '2025-09-15 00:00:00+00'
GROUP BY ALL

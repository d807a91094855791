WITH offsets AS (
    SELECT 'raw_messages' AS topic, msg_partition, msg_offset FROM raw_messages
    UNION ALL
    SELECT 'cleaned_messages', msg_partition, msg_offset FROM cleaned_messages
    UNION ALL
    SELECT 'dead_letters', msg_partition, msg_offset FROM dead_letters
)
SELECT
    topic,
    msg_partition,
    lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) + 1
        AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing
FROM offsets
QUALIFY missing > 0

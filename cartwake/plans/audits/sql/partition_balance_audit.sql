WITH messages AS (
    SELECT 'raw_messages' AS topic, * FROM raw_messages
    UNION ALL
    SELECT 'cleaned_messages', * FROM cleaned_messages
    UNION ALL
    SELECT 'dead_letters', * FROM dead_letters
),
keys AS (
    SELECT topic, msg_partition, decode(msg_key) AS msg_key, count(*) AS sent
    FROM messages
    GROUP BY ALL
)
SELECT
    topic,
    msg_partition,
    CAST(sum(sent) AS BIGINT) AS messages,
    sum(sent) / avg(sum(sent)) OVER (PARTITION BY topic) AS relative_load,
    count(*) AS keys,
    first(msg_key ORDER BY sent DESC, msg_key NULLS FIRST) AS busiest_key,
    max(sent) / sum(sent) AS busiest_key_share
FROM keys
GROUP BY topic, msg_partition

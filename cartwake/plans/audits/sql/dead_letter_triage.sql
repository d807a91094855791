SELECT
    CAST(broker_ts AS DATE) AS day,
    violations,
    count(*) AS letters,
    count(DISTINCT raw_json) AS payloads
FROM decoded_payloads
WHERE topic = 'dead'
GROUP BY ALL

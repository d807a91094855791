SELECT date_trunc('minute', event_ts) AS time, event_type AS metric, count(*) AS value
FROM stored_events
WHERE event_ts BETWEEN '2025-09-01' AND '2025-09-15'
GROUP BY ALL
ORDER BY time, metric

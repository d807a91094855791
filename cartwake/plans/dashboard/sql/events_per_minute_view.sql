SELECT date_trunc('minute', event_ts) AS minute, event_type, count(*) AS events
FROM stored_events
GROUP BY ALL
ORDER BY minute DESC, event_type

SELECT count(*) FILTER (event_type = 'purchase') AS purchases
FROM stored_events
WHERE event_ts BETWEEN '2025-09-01' AND '2025-09-15'

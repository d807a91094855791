SELECT coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
FROM stored_events
WHERE event_ts BETWEEN '2025-09-01' AND '2025-09-15'

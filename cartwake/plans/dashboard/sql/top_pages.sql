SELECT page, count(*) AS events, count(DISTINCT user_id) AS users
FROM stored_events
WHERE event_ts BETWEEN '2025-09-01' AND '2025-09-15'
GROUP BY ALL
ORDER BY events DESC, page
LIMIT 10

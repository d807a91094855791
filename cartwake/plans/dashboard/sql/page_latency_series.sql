SELECT window_start AS time, page AS metric, avg_latency_ms AS value
FROM current_pages
WHERE event_type = 'page_view' AND window_start BETWEEN '2025-09-01' AND '2025-09-15'

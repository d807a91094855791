SELECT window_start AS time, * EXCLUDE (window_start, window_end)
FROM current_funnel
WHERE window_start BETWEEN '2025-09-01' AND '2025-09-15'
ORDER BY time

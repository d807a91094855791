SELECT
    device,
    country,
    CAST(sum(event_count) AS BIGINT) AS events,
    CAST(sum(purchases) AS BIGINT) AS purchases,
    sum(revenue) AS revenue
FROM current_devices
WHERE window_start BETWEEN '2025-09-01' AND '2025-09-15'
GROUP BY ALL
ORDER BY events DESC, device, country
LIMIT 20

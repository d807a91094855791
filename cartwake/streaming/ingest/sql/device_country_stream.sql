SELECT
    window_start,
    window_end,
    coalesce(device, 'unknown') AS device,
    coalesce(country, 'ZZ') AS country,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(paid) AS revenue
FROM cleaned_events
GROUP BY ALL

WITH sessions AS (
    SELECT
        first(coalesce(device, 'unknown') ORDER BY event_ts, event_id) AS device,
        first(coalesce(utm_source, '(none)') ORDER BY event_ts, event_id) AS utm_source,
        (epoch_us(min(event_ts) FILTER (event_type = 'purchase')) - epoch_us(min(event_ts)))
            // 1000000 AS seconds
    FROM stored_events
    GROUP BY session_id
)
SELECT
    device,
    utm_source,
    count(*) AS buying_sessions,
    list_sort(list(seconds))[(50 * count(*) + 99) // 100] AS p50_seconds,
    list_sort(list(seconds))[(90 * count(*) + 99) // 100] AS p90_seconds
FROM sessions
WHERE seconds IS NOT NULL
GROUP BY device, utm_source

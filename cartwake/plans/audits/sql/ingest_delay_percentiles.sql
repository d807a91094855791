WITH delays AS (
    SELECT
        date_trunc('hour', ingested_at) AS hour_start,
        epoch_us(ingested_at) - epoch_us(event_ts) AS delay
    FROM stored_events
)
SELECT
    hour_start,
    count(*) AS events,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_us,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_us,
    max(delay) AS max_us,
    count(*) FILTER (delay > 120000000) AS late_events,
    count(*) FILTER (delay < 0) AS future_events
FROM delays
GROUP BY hour_start

WITH slow AS (
    SELECT page, window_start, window_end, count(*) AS views, avg(latency_ms) AS mean_ms
    FROM cleaned_events
    WHERE event_type = 'page_view' AND latency_ms IS NOT NULL
    GROUP BY ALL
    HAVING mean_ms > 300
),
runs AS (
    SELECT *,
        window_start - to_minutes(row_number() OVER (PARTITION BY page ORDER BY window_start)) AS run
    FROM slow
)
SELECT
    page,
    min(window_start) AS started_at,
    max(window_end) AS ended_at,
    CAST(sum(views) AS BIGINT) AS views,
    max(mean_ms) AS worst_latency_ms
FROM runs
GROUP BY page, run

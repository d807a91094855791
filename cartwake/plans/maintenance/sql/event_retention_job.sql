WITH runs (run, now) AS (
    VALUES
        (1, TIMESTAMPTZ '2025-09-12 00:00:00+00'),
        (2, TIMESTAMPTZ '2025-09-15 06:00:00+00'),
        (3, TIMESTAMPTZ '2025-09-15 06:00:00+00')
)
SELECT
    run,
    CASE WHEN event_ts < now - INTERVAL 7 DAY THEN 'archive' ELSE 'live' END AS store,
    event_ts::DATE AS day,
    count(*) AS events,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_sum
FROM stored_events JOIN runs ON run > 1 OR ingested_at < now
GROUP BY ALL

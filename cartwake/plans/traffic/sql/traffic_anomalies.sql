WITH minutes AS (
    SELECT minute, count(event_id) AS events
    FROM range(TIMESTAMPTZ '2025-09-01', TIMESTAMPTZ '2025-09-15', INTERVAL 1 MINUTE) AS t (minute)
    LEFT JOIN stored_events ON date_trunc('minute', event_ts) = minute
    GROUP BY minute
),
judged AS (
    SELECT *,
        sum(events) OVER hour_before AS total,
        60 * sum(events * events) OVER hour_before - total * total AS spread,
        60 * events - total AS excess
    FROM minutes
    WINDOW hour_before AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER hour_before = 60
)
SELECT
    minute,
    events,
    total / 60 AS baseline_mean,
    sqrt(spread) / 60 AS baseline_sd,
    if(excess > 0, 'spike', 'drop') AS direction
FROM judged
WHERE excess * excess > 9 * greatest(spread, 3600)

WITH marks AS (
    SELECT
        broker_ts,
        max(max(event_ts)) OVER (
            ORDER BY broker_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_mark
    FROM cleaned_events
    GROUP BY broker_ts
),
trials AS (
    SELECT limit_seconds, window_end, high_mark, paid
    FROM unnest([0, 60, 120, 300, 900, 3600]) AS limits (limit_seconds)
    LEFT JOIN (cleaned_events JOIN marks USING (broker_ts)) ON true
)
SELECT
    limit_seconds,
    count(window_end) AS events,
    count(*) FILTER (lost) AS lost_events,
    coalesce(sum(paid) FILTER (lost), 0) AS lost_revenue
FROM (SELECT *, window_end <= high_mark - to_seconds(limit_seconds) AS lost FROM trials)
GROUP BY limit_seconds

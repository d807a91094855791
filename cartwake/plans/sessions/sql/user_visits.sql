WITH marked AS (
    SELECT *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
            + INTERVAL 30 MINUTE AS resumed
    FROM stored_events
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (resumed) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM marked
)
SELECT
    user_id,
    visit,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at,
    count(*) AS events,
    count(DISTINCT session_id) AS sessions,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
FROM numbered
GROUP BY ALL

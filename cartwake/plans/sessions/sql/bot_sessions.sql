WITH bursts AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY session_id ORDER BY epoch_us(event_ts) RANGE 59999999 PRECEDING
        ) AS burst
    FROM stored_events
)
SELECT
    session_id,
    max(burst) AS peak_events,
    first(event_ts ORDER BY burst DESC, event_ts) AS peak_at,
    count(*) AS events,
    count(DISTINCT page) AS pages
FROM bursts
GROUP BY session_id
HAVING peak_events >= 20

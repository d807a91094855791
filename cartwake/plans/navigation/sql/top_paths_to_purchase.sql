WITH walked AS (
    SELECT
        event_type,
        amount,
        concat_ws(
            ' > ',
            lag(viewed, 3 IGNORE NULLS) OVER in_session,
            lag(viewed, 2 IGNORE NULLS) OVER in_session,
            lag(viewed, 1 IGNORE NULLS) OVER in_session
        ) AS path
    FROM (SELECT *, CASE WHEN event_type = 'page_view' THEN page END AS viewed FROM stored_events)
    WINDOW in_session AS (PARTITION BY session_id ORDER BY event_ts, event_id)
)
SELECT path, count(*) AS purchases, coalesce(sum(amount), 0) AS revenue
FROM walked
WHERE event_type = 'purchase'
GROUP BY path
ORDER BY purchases DESC, path
LIMIT 100

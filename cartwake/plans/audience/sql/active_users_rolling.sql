WITH activity AS (
    SELECT *, min(active_on) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS active_on FROM stored_events)
)
SELECT
    day,
    count(*) FILTER (active_on = day) AS daily_users,
    count(*) FILTER (first_day = day) AS new_users,
    count(DISTINCT user_id) AS weekly_users,
    daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT active_on AS day FROM activity)
JOIN activity ON active_on BETWEEN day - 6 AND day
GROUP BY day

SELECT
    session_id,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(DISTINCT device) AS devices,
    count(DISTINCT country) AS countries,
    count(DISTINCT utm_source) AS sources
FROM stored_events
GROUP BY session_id
HAVING greatest(users, devices, countries, sources) > 1

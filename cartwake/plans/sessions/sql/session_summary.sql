SELECT
    session_id,
    first(user_id ORDER BY event_ts, event_id) AS user_id,
    first(device ORDER BY event_ts, event_id) AS device,
    first(country ORDER BY event_ts, event_id) AS country,
    first(utm_source ORDER BY event_ts, event_id) AS utm_source,
    first(page ORDER BY event_ts, event_id) AS entry_page,
    last(page ORDER BY event_ts, event_id) AS exit_page,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at,
    count(*) AS events,
    count(DISTINCT page) AS pages,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
FROM stored_events
GROUP BY session_id

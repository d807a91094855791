WITH marked AS (
    SELECT *,
        bool_or(event_type = 'purchase')
            OVER (PARTITION BY session_id ORDER BY event_ts DESC, event_id DESC) AS buys_later
    FROM stored_events
)
SELECT
    page,
    count(DISTINCT session_id) FILTER (event_type = 'page_view') AS view_sessions,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS cart_sessions,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart' AND buys_later)
        AS buying_sessions,
    cart_sessions / nullif(view_sessions, 0) AS cart_rate,
    (cart_sessions - buying_sessions) / cart_sessions AS abandon_rate
FROM marked
GROUP BY page
HAVING cart_sessions > 0

-- Each page view with the page that its session viewed before.
SELECT
    session_id,
    lag(page) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS from_page,
    page AS to_page
FROM stored_events
WHERE event_type = 'page_view'

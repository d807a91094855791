WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS audience
    FROM (SELECT DISTINCT session_id, page FROM stored_events WHERE event_type = 'page_view')
)
SELECT
    a.page AS page_a,
    b.page AS page_b,
    count(*) AS sessions,
    a.audience AS sessions_a,
    b.audience AS sessions_b,
    count(*) * (SELECT count(DISTINCT session_id) FROM seen) / (a.audience * b.audience) AS lift
FROM seen AS a JOIN seen AS b ON a.session_id = b.session_id AND a.page < b.page
GROUP BY a.page, b.page, a.audience, b.audience
HAVING count(*) >= 3

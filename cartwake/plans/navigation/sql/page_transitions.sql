SELECT
    from_page,
    to_page,
    count(*) AS transitions,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM view_steps
WHERE from_page IS NOT NULL
GROUP BY from_page, to_page

WITH RECURSIVE links AS (SELECT DISTINCT from_page, to_page FROM view_steps),
reached (page, depth) USING KEY (page) AS (
    SELECT DISTINCT to_page, 0 FROM links WHERE to_page = '/'
    UNION ALL
    SELECT DISTINCT to_page, depth + 1
    FROM reached JOIN links ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth
FROM (SELECT DISTINCT to_page AS page FROM links) LEFT JOIN reached USING (page)

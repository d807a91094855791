SELECT
    CASE
        WHEN coalesce(referrer, '') = '' THEN 'direct'
        WHEN referrer LIKE '/%' THEN 'internal'
        WHEN referrer ILIKE 'http://%' OR referrer ILIKE 'https://%' THEN 'external'
        ELSE 'other'
    END AS kind,
    regexp_extract(lower(coalesce(referrer, '')), '^https?://(?:www\.)?([^/?#:]*)', 1) AS host,
    count(*) AS views,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users
FROM stored_events
WHERE event_type = 'page_view'
GROUP BY ALL

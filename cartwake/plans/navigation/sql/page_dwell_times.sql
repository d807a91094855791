WITH stays AS (
    SELECT
        page,
        lead(epoch_us(event_ts)) OVER (PARTITION BY session_id ORDER BY event_ts, event_id)
            - epoch_us(event_ts) AS micros
    FROM stored_events
    WHERE event_type = 'page_view'
)
SELECT
    page,
    count(*) AS timed_views,
    count(*) FILTER (micros // 1000000 > 30 * 60) AS long_stays,
    list_sort(list(micros // 1000000))[(50 * count(*) + 99) // 100] AS p50_seconds,
    list_sort(list(micros // 1000000))[(90 * count(*) + 99) // 100] AS p90_seconds
FROM stays
WHERE micros IS NOT NULL
GROUP BY page

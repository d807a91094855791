WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS opening, page, count(*) AS events
    FROM cleaned_events
    GROUP BY ALL
)
SELECT
    this.opening AS window_start,
    CAST(row_number() OVER (PARTITION BY this.opening ORDER BY this.events DESC, this.page)
        AS INTEGER) AS place,
    this.page,
    this.events,
    coalesce(earlier.events, 0) AS previous_events
FROM counts AS this
LEFT JOIN counts AS earlier
    ON earlier.page = this.page AND earlier.opening = this.opening - INTERVAL 5 MINUTE
QUALIFY place <= 10

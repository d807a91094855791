-- The current snapshot of each minute, page and event type.
SELECT *, count(*) OVER (PARTITION BY window_start, page, event_type) AS snapshots
FROM page_snapshots
QUALIFY row_number() OVER (
    PARTITION BY window_start, page, event_type
    ORDER BY event_count DESC, unique_users DESC, unique_sessions DESC,
        avg_latency_ms DESC NULLS LAST, total_amount DESC, window_end DESC
) = 1

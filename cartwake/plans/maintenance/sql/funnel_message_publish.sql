SELECT 'funnel' AS msg_key, * REPLACE (
    date_trunc('millisecond', window_start) AS window_start,
    date_trunc('millisecond', window_end) AS window_end
)
FROM funnel_snapshots

WITH summed AS (
    SELECT CAST(window_start AS DATE) AS day, device, country, count(*) AS snapshots,
        CAST(sum(event_count) AS BIGINT) AS summed_events, sum(revenue) AS summed_revenue
    FROM device_snapshots
    GROUP BY ALL
),
actual AS (
    SELECT CAST(window_start AS DATE) AS day, device, country, count(*) AS minutes,
        CAST(sum(event_count) AS BIGINT) AS true_events, sum(revenue) AS true_revenue
    FROM current_devices
    GROUP BY ALL
)
SELECT
    day, device, country, snapshots, minutes, summed_events, true_events, summed_revenue,
    true_revenue, summed_events / nullif(true_events, 0) AS inflation
FROM summed JOIN actual USING (day, device, country)

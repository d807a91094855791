-- The current snapshot of each minute, device and country.
SELECT *
FROM device_snapshots
QUALIFY row_number() OVER (
    PARTITION BY window_start, device, country
    ORDER BY event_count DESC, purchases DESC, revenue DESC, window_end DESC
) = 1

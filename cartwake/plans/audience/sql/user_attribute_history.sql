WITH observed AS (
    SELECT
        user_id,
        event_ts,
        event_id,
        coalesce(device, 'unknown') AS device,
        coalesce(country, 'ZZ') AS country
    FROM stored_events
), marked AS (
    SELECT
        *,
        (device, country) IS DISTINCT FROM
            lag((device, country)) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS opens
    FROM observed
), numbered AS (
    SELECT
        *,
        sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)::BIGINT AS version
    FROM marked
)
SELECT
    user_id,
    version,
    device,
    country,
    min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
    count(*) AS events
FROM numbered
GROUP BY user_id, version, device, country

-- The first cleaned message of each event id.
SELECT *
FROM cleaned_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, msg_partition, msg_offset) = 1

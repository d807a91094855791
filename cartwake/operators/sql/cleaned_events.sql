-- The events of the cleaned feed.
SELECT * EXCLUDE (topic) FROM complete_events WHERE topic = 'cleaned'

WITH RECURSIVE presence AS (
    SELECT DISTINCT session_id, user_id FROM stored_events WHERE session_id <> '' AND user_id <> ''
),
links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM presence AS a JOIN presence AS b USING (session_id)
),
reach (user_id, other) AS (
    SELECT user_id, user_id FROM stored_events
    UNION
    SELECT user_id, there FROM reach JOIN links ON here = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id

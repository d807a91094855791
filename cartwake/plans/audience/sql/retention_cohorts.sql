WITH dated AS (
    SELECT *, CAST(min(event_ts) OVER (PARTITION BY user_id) AS DATE) AS cohort_day
    FROM stored_events
),
cohorts AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL)
SELECT
    cohort_day,
    CAST(CAST(event_ts AS DATE) - cohort_day AS INTEGER) AS day_offset,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_users AS retention,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
FROM dated JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day_offset, cohort_users

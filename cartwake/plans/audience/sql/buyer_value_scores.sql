WITH buyers AS (
    SELECT
        user_id,
        max(event_ts) AS last_purchase,
        count(*) AS purchases,
        coalesce(sum(amount), 0) AS revenue,
        count(*) OVER () AS n
    FROM stored_events
    WHERE event_type = 'purchase'
    GROUP BY user_id
)
SELECT
    * EXCLUDE (n),
    CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // n AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // n AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n AS INTEGER) AS monetary_score
FROM buyers

WITH stored AS (
    SELECT
        date_trunc('minute', event_ts) AS window_start,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        sum(amount) FILTER (event_type = 'purchase') AS revenue
    FROM stored_events
    GROUP BY 1
), shares AS (
    SELECT * FROM stored_funnel
    QUALIFY row_number() OVER (
        PARTITION BY writer_id, window_start
        ORDER BY page_views DESC, clicks DESC, add_to_carts DESC, purchases DESC, revenue DESC
    ) = 1
), counted AS (
    SELECT window_start, sum(COLUMNS(* EXCLUDE (writer_id, window_start, window_end)))
    FROM shares
    GROUP BY window_start
)
SELECT
    window_start,
    coalesce(s.page_views, 0) - coalesce(f.page_views, 0)::BIGINT AS missing_page_views,
    coalesce(s.clicks, 0) - coalesce(f.clicks, 0)::BIGINT AS missing_clicks,
    coalesce(s.add_to_carts, 0) - coalesce(f.add_to_carts, 0)::BIGINT AS missing_add_to_carts,
    coalesce(s.purchases, 0) - coalesce(f.purchases, 0)::BIGINT AS missing_purchases,
    coalesce(s.revenue, 0) - coalesce(f.revenue, 0) AS missing_revenue
FROM stored AS s FULL JOIN counted AS f USING (window_start)
WHERE missing_page_views <> 0 OR missing_clicks <> 0 OR missing_add_to_carts <> 0
    OR missing_purchases <> 0 OR missing_revenue <> 0

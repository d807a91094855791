-- The current funnel snapshot of each minute.
SELECT *
FROM funnel_snapshots
QUALIFY row_number() OVER (
    PARTITION BY window_start
    ORDER BY page_views DESC, clicks DESC, add_to_carts DESC, purchases DESC, revenue DESC
) = 1

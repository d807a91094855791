WITH matched AS (
    SELECT
        cart.msg_partition, cart.msg_offset, cart.event_id, cart.session_id, cart.page,
        cart.event_ts AS cart_ts,
        CASE WHEN purchase.event_ts <= cart.event_ts + INTERVAL 30 MINUTE
            THEN purchase.event_ts END AS purchase_ts
    FROM (SELECT * FROM cleaned_events WHERE event_type = 'add_to_cart') AS cart
    ASOF LEFT JOIN (SELECT * FROM cleaned_events WHERE event_type = 'purchase') AS purchase
        ON cart.session_id = purchase.session_id AND cart.event_ts <= purchase.event_ts
)
SELECT *,
    CASE
        WHEN purchase_ts IS NOT NULL THEN 'purchased'
        WHEN (SELECT max(event_ts) FROM cleaned_events) > cart_ts + INTERVAL 30 MINUTE
            THEN 'abandoned'
        ELSE 'open'
    END AS outcome
FROM matched

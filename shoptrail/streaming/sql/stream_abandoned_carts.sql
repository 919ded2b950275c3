SELECT user_id, product_id, event_time AS cart_time, user_session, price
FROM raw_events c
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM raw_events p
        WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
            AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
    )
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY user_id, product_id, event_time)

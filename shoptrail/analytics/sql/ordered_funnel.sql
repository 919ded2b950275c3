WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER journey AS first_view
    FROM wh_fact_events
    WINDOW journey AS (PARTITION BY user_id, user_session, product_id)
),
journeys AS (
    SELECT product_id,
        min(event_time) FILTER (event_type = 'cart' AND event_time >= first_view) AS first_cart,
        max(event_time) FILTER (event_type = 'purchase') AS last_purchase
    FROM viewed
    WHERE first_view IS NOT NULL
    GROUP BY user_id, user_session, product_id
)
SELECT category_id, count(*) AS viewed, count(first_cart) AS carted,
    count(*) FILTER (last_purchase >= first_cart) AS purchased
FROM journeys JOIN wh_dim_product USING (product_id)
GROUP BY category_id

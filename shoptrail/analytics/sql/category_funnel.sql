SELECT category_id,
    count(DISTINCT user_id) FILTER (event_type = 'view') AS views,
    count(DISTINCT user_id) FILTER (event_type = 'cart') AS carts,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchases
FROM wh_fact_events JOIN wh_dim_product USING (product_id)
GROUP BY category_id
ORDER BY views DESC, category_id
LIMIT 10

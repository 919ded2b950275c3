SELECT brand, month, sum(price) AS total_revenue
FROM wh_fact_events JOIN wh_dim_product USING (product_id) JOIN wh_dim_date USING (date_key)
WHERE event_type = 'purchase'
GROUP BY brand, month
ORDER BY total_revenue DESC, brand NULLS LAST, month
LIMIT 10

SELECT category_code, sum(price) AS revenue
FROM wh_fact_events JOIN wh_dim_product USING (product_id) JOIN wh_dim_category USING (category_id)
GROUP BY category_code
ORDER BY revenue DESC, category_code NULLS LAST
LIMIT 10

WITH {{star/amount_rows}}
SELECT date_trunc('hour', event_time) AS event_hour, coalesce(c.main_category, 'unknown') AS main_category,
    count(*) AS purchases, sum(price) AS revenue
FROM amounts
    LEFT JOIN wh_dim_product p USING (product_id)
    LEFT JOIN wh_dim_category c ON c.category_id = p.category_id
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY 1, 2

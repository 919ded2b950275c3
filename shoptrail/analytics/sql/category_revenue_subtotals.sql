SELECT CASE grouping(main_category, sub_category) WHEN 0 THEN 'sub' WHEN 1 THEN 'main' ELSE 'total' END AS level,
    main_category, sub_category, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    coalesce(sum(price), 0) AS revenue
FROM wh_fact_events JOIN wh_dim_product USING (product_id) JOIN wh_dim_category USING (category_id)
WHERE event_type = 'purchase'
GROUP BY ROLLUP (main_category, sub_category)

WITH {{plans/pending_runs}},
{{plans/file_by_file_load}},
facts AS (
    SELECT * FROM wh_fact_events UNION ALL BY NAME SELECT * FROM new_facts
),
products AS (
    SELECT product_id, category_id FROM wh_dim_product
    UNION ALL
    SELECT product_id, category_id FROM first_products ANTI JOIN wh_dim_product USING (product_id)
),
categories AS (
    SELECT category_id, main_category FROM wh_dim_category
    UNION ALL
    SELECT category_id, split_part(coalesce(first(category_code ORDER BY run_id, row_seq), 'unknown'), '.', 1)
    FROM kept ANTI JOIN wh_dim_category USING (category_id)
    GROUP BY category_id
),
days AS (
    SELECT date_key // 100 % 100 AS day, main_category,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
        coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
    FROM facts JOIN products USING (product_id) JOIN categories USING (category_id)
    WHERE date_key // 10000 = 201911
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY main_category ORDER BY day) AS month_to_date_revenue FROM days

WITH {{quality/gated_events}},
latest AS (
    SELECT product_id, category_id, brand, price::VARCHAR::DECIMAL(10, 2) AS price
    FROM passed
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, row_seq DESC) = 1
)
SELECT product_id, p.category_id, p.brand, coalesce(price, p.base_price) AS base_price,
    CASE WHEN price IS NULL OR price = p.base_price THEN 'unchanged' ELSE 'updated' END AS action
FROM wh_dim_product p LEFT JOIN latest USING (product_id)
UNION ALL
SELECT *, 'inserted'
FROM latest ANTI JOIN wh_dim_product USING (product_id) SEMI JOIN wh_dim_category USING (category_id)

WITH products AS (
    SELECT *, false AS inserted FROM wh_dim_product
    UNION ALL
    SELECT *, true FROM ({{star/dim_product_strict}}) ANTI JOIN wh_dim_product USING (product_id)
),
categories AS (
    SELECT * FROM wh_dim_category
    UNION ALL
    SELECT * FROM ({{star/dim_category_strict}}) ANTI JOIN wh_dim_category USING (category_id)
)
SELECT products.*, main_category FROM products LEFT JOIN categories USING (category_id)

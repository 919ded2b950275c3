WITH products AS ({{star/dim_product_strict}}),
compared(table_name, key, column_name, stored, incoming) AS (
    SELECT 'dim_product', product_id, 'category_id', s.category_id::VARCHAR, i.category_id::VARCHAR
    FROM wh_dim_product s JOIN products i USING (product_id)
    UNION ALL
    SELECT 'dim_product', product_id, 'brand', s.brand, i.brand
    FROM wh_dim_product s JOIN products i USING (product_id)
    UNION ALL
    SELECT 'dim_category', category_id, 'category_code', s.category_code, i.category_code
    FROM wh_dim_category s JOIN ({{star/dim_category_strict}}) i USING (category_id)
)
SELECT * FROM compared WHERE stored IS DISTINCT FROM incoming

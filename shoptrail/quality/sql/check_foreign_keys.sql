WITH {{star/draft_tables}},
orphans(table_name, column_name, missing_key) AS (
    SELECT 'fact_events', 'product_id', product_id FROM draft_facts ANTI JOIN wh_dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_events', 'date_key', date_key FROM draft_facts ANTI JOIN wh_dim_date USING (date_key)
    UNION ALL
    SELECT 'dim_product', 'category_id', category_id FROM draft_products ANTI JOIN wh_dim_category USING (category_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL

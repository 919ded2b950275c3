WITH {{star/draft_tables}},
key_values(table_name, key_column, value) AS (
    SELECT 'dim_category', 'category_id', category_id::VARCHAR FROM draft_categories
    UNION ALL SELECT 'dim_category', 'category_id', category_id::VARCHAR FROM wh_dim_category
    UNION ALL SELECT 'dim_product', 'product_id', product_id::VARCHAR FROM draft_products
    UNION ALL SELECT 'dim_product', 'product_id', product_id::VARCHAR FROM wh_dim_product
    UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM draft_dates
    UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM wh_dim_date
    UNION ALL SELECT 'dim_date', 'event_hour', event_hour::VARCHAR FROM draft_dates
    UNION ALL SELECT 'dim_date', 'event_hour', event_hour::VARCHAR FROM wh_dim_date
    UNION ALL SELECT 'fact_events', 'event_id', event_id::VARCHAR FROM draft_facts
    UNION ALL SELECT 'fact_events', 'event_id', event_id::VARCHAR FROM wh_fact_events
    UNION ALL SELECT 'load_log', 'run_id', run_id::VARCHAR FROM wh_load_log
),
counted AS (SELECT *, count(*) AS copies FROM key_values GROUP BY ALL),
key_columns(table_name, key_column) AS (
    VALUES ('dim_category', 'category_id'), ('dim_product', 'product_id'), ('dim_date', 'date_key'),
        ('dim_date', 'event_hour'), ('fact_events', 'event_id'), ('load_log', 'run_id')
)
SELECT table_name, key_column,
    coalesce(sum(copies), 0)::BIGINT AS total_rows,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_keys,
    count(value) FILTER (copies > 1) AS repeated_keys,
    total_rows - null_keys - count(value) AS surplus_rows
FROM key_columns LEFT JOIN counted USING (table_name, key_column)
GROUP BY table_name, key_column

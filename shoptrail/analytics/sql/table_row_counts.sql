SELECT 'raw_events' AS table_name, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'dim_category', count(*) FROM wh_dim_category
UNION ALL SELECT 'dim_product', count(*) FROM wh_dim_product
UNION ALL SELECT 'dim_date', count(*) FROM wh_dim_date
UNION ALL SELECT 'fact_events', count(*) FROM wh_fact_events
UNION ALL SELECT 'load_log', count(*) FROM wh_load_log

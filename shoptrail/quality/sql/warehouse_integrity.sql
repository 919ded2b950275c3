WITH nulls(table_name, column_name, violations) AS (
    SELECT 'dim_category', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['category_id', 'main_category'])) FROM wh_dim_category) ON *)
    UNION ALL
    SELECT 'dim_product', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['product_id', 'category_id'])) FROM wh_dim_product) ON *)
    UNION ALL
    SELECT 'dim_date', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM wh_dim_date) ON *)
    UNION ALL
    SELECT 'fact_events', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM wh_fact_events) ON *)
    UNION ALL
    SELECT 'load_log', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['run_id', 'source_file', 'run_started_at'])) FROM wh_load_log)
        ON *
    )
)
SELECT table_name, column_name, 'not_null' AS rule, violations FROM nulls
UNION ALL SELECT 'fact_events', 'event_type', 'allowed_values', count(*)
    FROM wh_fact_events WHERE event_type NOT IN ('view', 'cart', 'purchase')
UNION ALL SELECT 'load_log', 'status', 'allowed_values', count(*)
    FROM wh_load_log WHERE status NOT IN ('running', 'success', 'failed')
UNION ALL SELECT 'fact_events', 'price', 'non_negative', count(*) FROM wh_fact_events WHERE price < 0
UNION ALL SELECT 'dim_category', 'category_id', 'unique', count(category_id) - count(DISTINCT category_id)
    FROM wh_dim_category
UNION ALL SELECT 'dim_product', 'product_id', 'unique', count(product_id) - count(DISTINCT product_id)
    FROM wh_dim_product
UNION ALL SELECT 'dim_date', 'date_key', 'unique', count(date_key) - count(DISTINCT date_key) FROM wh_dim_date
UNION ALL SELECT 'dim_date', 'event_hour', 'unique', count(event_hour) - count(DISTINCT event_hour)
    FROM wh_dim_date
UNION ALL SELECT 'fact_events', 'event_id', 'unique', count(event_id) - count(DISTINCT event_id)
    FROM wh_fact_events
UNION ALL SELECT 'load_log', 'run_id', 'unique', count(run_id) - count(DISTINCT run_id) FROM wh_load_log
UNION ALL SELECT 'dim_product', 'category_id', 'foreign_key', count(category_id)
    FROM wh_dim_product ANTI JOIN wh_dim_category USING (category_id)
UNION ALL SELECT 'fact_events', 'product_id', 'foreign_key', count(product_id)
    FROM wh_fact_events ANTI JOIN wh_dim_product USING (product_id)
UNION ALL SELECT 'fact_events', 'date_key', 'foreign_key', count(date_key)
    FROM wh_fact_events ANTI JOIN wh_dim_date USING (date_key)

WITH {{star/draft_tables}},
counts(table_name, column_name, rule, violations) AS (
    SELECT 'fact_events', 'date_key', 'not_null', count(*) - count(date_key) FROM draft_facts
    UNION ALL SELECT 'fact_events', 'event_time', 'not_null', count(*) - count(event_time) FROM draft_facts
    UNION ALL SELECT 'fact_events', 'event_type', 'not_null', count(*) - count(event_type) FROM draft_facts
    UNION ALL SELECT 'fact_events', 'product_id', 'not_null', count(*) - count(product_id) FROM draft_facts
    UNION ALL SELECT 'fact_events', 'user_id', 'not_null', count(*) - count(user_id) FROM draft_facts
    UNION ALL SELECT 'fact_events', 'user_session', 'not_null', count(*) - count(user_session) FROM draft_facts
    UNION ALL SELECT 'fact_events', 'price', 'not_null', count(*) - count(price) FROM draft_facts
    UNION ALL SELECT 'dim_product', 'category_id', 'not_null', count(*) - count(category_id) FROM draft_products
    UNION ALL SELECT 'dim_date', 'date_key', 'not_null', count(*) - count(date_key) FROM draft_dates
    UNION ALL SELECT 'dim_date', 'event_hour', 'not_null', count(*) - count(event_hour) FROM draft_dates
    UNION ALL SELECT 'fact_events', 'event_type', 'allowed_values', count(*)
        FROM draft_facts WHERE event_type NOT IN ('view', 'cart', 'purchase')
    UNION ALL SELECT 'load_log', 'status', 'allowed_values', count(*)
        FROM wh_load_log WHERE status NOT IN ('running', 'success', 'failed')
    UNION ALL SELECT 'fact_events', 'price', 'non_negative', count(*) FROM draft_facts WHERE price < 0
)
SELECT * FROM counts

WITH {{star/draft_tables}},
counts(table_name, candidate_rows, violating_rows) AS (
    SELECT 'dim_category', count(*), count(*) FILTER (codes > 1)
    FROM (SELECT count(*) OVER (PARTITION BY category_id) AS codes FROM draft_categories)
    UNION ALL
    SELECT 'dim_product', count(*),
        count(*) FILTER (category_id IS NULL OR category_id NOT IN (SELECT category_id FROM draft_categories))
    FROM draft_products
    UNION ALL
    SELECT 'dim_date', count(*), count(*) - count(date_key) FROM draft_dates
    UNION ALL
    SELECT 'fact_events', count(*),
        count(*) FILTER (
            event_time IS NULL OR product_id IS NULL OR user_id IS NULL OR user_session IS NULL OR price < 0
            OR (event_type IN ('view', 'cart', 'purchase')) IS NOT TRUE
        )
    FROM draft_facts
)
SELECT *, CASE WHEN sum(violating_rows) OVER () = 0 THEN candidate_rows ELSE 0 END AS stored_rows FROM counts

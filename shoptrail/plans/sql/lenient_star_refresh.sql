WITH categories AS (
    SELECT category_id, min(category_code) AS category_code FROM ({{star/dim_category_lenient}}) GROUP BY category_id
)
SELECT row_seq, row_seq - (SELECT min(row_seq) FROM raw_events) + 1 AS event_id, f.* EXCLUDE (row_seq),
    category_id, category_code
FROM ({{star/fact_events_lenient}}) f
    JOIN ({{star/dim_product_lenient}}) USING (product_id)
    JOIN categories USING (category_id)
WHERE price >= 0 AND event_type IN ('view', 'cart', 'purchase')

WITH {{star/priced_rows}}
SELECT row_seq, {{star/fact_fields}}
FROM priced SEMI JOIN ({{star/dim_product_lenient}}) USING (product_id)
WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL

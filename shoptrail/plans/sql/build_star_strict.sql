WITH {{quality/gated_events}}
SELECT row_number() OVER (ORDER BY row_seq) AS event_id, {{star/fact_fields}},
    p.category_id, p.brand, main_category, isodow(event_time) >= 6 AS is_weekend
FROM passed
    JOIN ({{star/dim_product_strict}}) p USING (product_id)
    JOIN ({{star/dim_category_strict}}) c ON c.category_id = p.category_id

WITH {{plans/pending_runs}},
{{plans/file_by_file_load}},
products AS (
    SELECT * FROM wh_dim_product
    UNION ALL
    SELECT * EXCLUDE (run_id) FROM first_products ANTI JOIN wh_dim_product USING (product_id)
)
SELECT (SELECT coalesce(max(event_id), 0) FROM wh_fact_events) + place AS event_id,
    new_facts.* EXCLUDE (place), category_id, brand, base_price
FROM new_facts JOIN products USING (product_id)

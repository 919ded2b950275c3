-- Shared step. What loading the `incoming` events adds, with each of the `runs` judged alone.
judged AS (
    SELECT *, {{quality/row_flags}},
        row_number() OVER (
            PARTITION BY run_id, user_id, product_id, event_time, event_type ORDER BY row_seq
        ) = 1 AS is_first
    FROM incoming JOIN runs USING (source_file)
),
kept AS (SELECT * FROM judged WHERE is_valid AND is_first),
run_products AS (
    SELECT run_id, product_id, category_id, brand, price::VARCHAR::DECIMAL(10, 2) AS base_price
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY run_id, product_id ORDER BY price DESC, row_seq DESC) = 1
        AND category_id IS NOT NULL
),
first_products AS (
    SELECT * FROM run_products QUALIFY run_id = min(run_id) OVER (PARTITION BY product_id)
),
new_facts AS (
    SELECT row_number() OVER (ORDER BY run_id, row_seq) AS place, run_id, source_file, {{star/fact_fields}}
    FROM kept SEMI JOIN run_products USING (run_id, product_id)
),
run_counts AS (
    SELECT run_id, source_file,
        (SELECT count(*) FROM judged j WHERE j.run_id = r.run_id) AS rows_extracted,
        (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id) AS rows_passed,
        (SELECT count(*) FROM new_facts f WHERE f.run_id = r.run_id) AS rows_loaded
    FROM runs r
)

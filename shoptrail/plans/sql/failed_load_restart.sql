WITH {{plans/pending_runs}},
{{plans/file_by_file_load}},
attempts AS (
    SELECT run_id + (run_id = max(run_id) OVER ())::INT AS attempt, run_id AS visible_through, source_file,
        'success' AS status, rows_extracted, rows_extracted - rows_passed AS rows_dropped, rows_loaded,
        NULL AS error_message
    FROM run_counts
    UNION ALL
    SELECT run_id, run_id - 1, source_file, 'failed', 0, 0, 0,
        'RehearsedFailure: ' || source_file || ' broke after its rows were written'
    FROM runs QUALIFY run_id = max(run_id) OVER ()
)
SELECT attempt AS run_id, source_file, status, rows_extracted, rows_dropped, rows_loaded, error_message,
    (SELECT count(*) FROM wh_fact_events)
        + (SELECT count(*) FROM new_facts f WHERE f.run_id <= visible_through) AS visible_facts,
    (SELECT count(*) FROM wh_dim_product) + (
        SELECT count(*) FROM first_products p ANTI JOIN wh_dim_product USING (product_id)
        WHERE p.run_id <= visible_through
    ) AS visible_products
FROM attempts

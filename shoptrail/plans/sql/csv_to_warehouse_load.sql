WITH {{sources/inbox_events}},
statuses AS (
    SELECT source_file,
        CASE
            WHEN source_file IN (SELECT source_file FROM wh_load_log WHERE status = 'success') THEN 'skipped'
            WHEN verdict = 'accepted' THEN 'success'
            ELSE 'failed'
        END AS status
    FROM verdicts
),
incoming AS (SELECT * FROM extracted),
runs AS (
    SELECT source_file, row_number() OVER (ORDER BY source_file) AS run_id FROM statuses WHERE status = 'success'
),
{{plans/file_by_file_load}},
additions AS (
    SELECT 'category' AS kind, min(run_id) AS run_id
    FROM kept ANTI JOIN wh_dim_category USING (category_id)
    WHERE category_id IS NOT NULL GROUP BY category_id
    UNION ALL
    SELECT 'product', run_id FROM first_products ANTI JOIN wh_dim_product USING (product_id)
    UNION ALL
    SELECT 'hour', min(run_id)
    FROM (SELECT run_id, strftime(event_time, '%Y%m%d%H')::BIGINT AS date_key FROM kept)
        ANTI JOIN wh_dim_date USING (date_key)
    GROUP BY date_key
)
SELECT source_file, status,
    coalesce(rows_extracted, 0) AS rows_extracted,
    coalesce(rows_extracted - rows_passed, 0) AS rows_dropped,
    coalesce(rows_passed - rows_loaded, 0) AS rows_orphaned,
    coalesce(rows_loaded, 0) AS rows_loaded,
    count(*) FILTER (kind = 'category') AS new_categories,
    count(*) FILTER (kind = 'product') AS new_products,
    count(*) FILTER (kind = 'hour') AS new_hours
FROM statuses LEFT JOIN run_counts USING (source_file) LEFT JOIN additions USING (run_id)
GROUP BY ALL

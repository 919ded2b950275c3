WITH files AS (
    SELECT source_file, count(event_id) AS rows_loaded
    FROM wh_load_log LEFT JOIN wh_fact_events USING (run_id)
    WHERE status = 'success'
    GROUP BY source_file
)
SELECT source_file, false AS is_total, rows_loaded FROM files
UNION ALL
SELECT 'COMBINED', true, coalesce(sum(rows_loaded), 0)::BIGINT FROM files

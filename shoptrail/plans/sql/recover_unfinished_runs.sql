WITH facts AS (SELECT run_id, count(*) AS held FROM wh_fact_events GROUP BY run_id)
SELECT run_id, source_file,
    CASE WHEN l.status = 'running' THEN 'failed' ELSE l.status END AS status,
    CASE WHEN l.status = 'running' THEN coalesce(held, 0) ELSE 0 END AS facts_removed,
    coalesce(held, 0) - facts_removed AS facts_kept,
    source_file NOT IN (SELECT source_file FROM wh_load_log s WHERE s.status = 'success') AS needs_load
FROM wh_load_log l LEFT JOIN facts USING (run_id)

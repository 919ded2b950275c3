-- Shared step. The raw event files that are not loaded yet, with the run ids that they get.
incoming AS (SELECT * FROM raw_events),
runs AS (
    SELECT source_file,
        (SELECT coalesce(max(run_id), 0) FROM wh_load_log) + row_number() OVER (ORDER BY min(row_seq)) AS run_id
    FROM raw_events
    WHERE source_file NOT IN (SELECT source_file FROM wh_load_log WHERE status = 'success')
    GROUP BY source_file
)

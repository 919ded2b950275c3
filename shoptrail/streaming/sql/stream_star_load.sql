WITH incoming AS (SELECT * FROM raw_events),
runs AS (
    SELECT source_file, row_number() OVER (ORDER BY min(row_seq)) AS run_id FROM raw_events GROUP BY source_file
),
{{plans/file_by_file_load}}
SELECT source_file, rows_extracted, rows_loaded, min(place) AS first_event_id, max(place) AS last_event_id,
    (SELECT count(*) FROM first_products p WHERE p.run_id = r.run_id) AS new_products,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM run_counts r LEFT JOIN new_facts USING (run_id, source_file)
GROUP BY r.run_id, source_file, rows_extracted, rows_loaded

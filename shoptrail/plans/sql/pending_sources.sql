WITH files AS (
    SELECT file_path, split_part(file_path, '/', -1) AS source_file, count(*) AS line_count
    FROM csv_lines WHERE file_path LIKE '%.csv' GROUP BY file_path
)
SELECT file_path, source_file, line_count, count(run_id) AS attempts,
    first(status ORDER BY run_id DESC) AS last_status,
    count(*) FILTER (status = 'success') = 0 AS pending
FROM files LEFT JOIN wh_load_log USING (source_file)
GROUP BY file_path, source_file, line_count

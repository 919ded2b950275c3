WITH {{star/clean_rows}}
SELECT * EXCLUDE (source_file) FROM clean ORDER BY event_time NULLS LAST, row_seq LIMIT 10

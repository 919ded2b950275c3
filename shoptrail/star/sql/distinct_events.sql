SELECT DISTINCT * EXCLUDE (row_seq, source_file) FROM raw_events

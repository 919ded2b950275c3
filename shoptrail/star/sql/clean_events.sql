WITH {{star/clean_rows}}
SELECT * EXCLUDE (row_seq, source_file) FROM clean

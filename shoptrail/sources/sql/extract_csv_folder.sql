WITH {{sources/inbox_events}}
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY row_seq) AS row_no,
    * EXCLUDE (source_file, row_seq)
FROM extracted

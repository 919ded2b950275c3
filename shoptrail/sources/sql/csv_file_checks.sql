WITH {{sources/inbox_events}}
SELECT source_file, verdict, missing_columns, rows_extracted, lines_skipped FROM verdicts

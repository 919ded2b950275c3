WITH {{sources/inbox_records}}
SELECT source_file, line_no, len(header)::INT AS expected_fields, found::INT AS found_fields,
    CASE WHEN is_kept THEN 'padded' ELSE 'skipped' END AS action, line_text
FROM records
WHERE found <> len(header)

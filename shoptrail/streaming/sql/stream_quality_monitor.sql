SELECT source_file,
    count(*) FILTER (is_valid) AS rows_accepted,
    count(*) FILTER (NOT is_valid) AS rows_quarantined,
    count(*) FILTER (null_critical_fields) AS null_critical_fields,
    count(*) FILTER (invalid_event_type) AS invalid_event_type,
    count(*) FILTER (bad_price) AS bad_price,
    count(*) FILTER (out_of_range_timestamp) AS out_of_range_timestamp
FROM (SELECT source_file, {{quality/row_flags}} FROM raw_events)
GROUP BY source_file

WITH flagged AS (
    SELECT source_file, {{quality/row_flags}},
        row_number() OVER (
            PARTITION BY source_file, user_id, product_id, event_time, event_type ORDER BY row_seq
        ) > 1 AS duplicate_events
    FROM raw_events
)
SELECT source_file, {{quality/report_columns}}
FROM flagged
GROUP BY source_file

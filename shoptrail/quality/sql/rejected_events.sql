WITH {{quality/gated_events}}
SELECT row_seq, source_file, null_critical_fields, invalid_event_type, bad_price,
    out_of_range_timestamp, duplicate_events
FROM flagged
WHERE duplicate_events OR NOT is_valid

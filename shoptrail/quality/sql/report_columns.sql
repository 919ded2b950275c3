-- Shared step. Columns: the quality report of a group of flagged events.
count(*) AS total_rows_processed,
count(*) FILTER (duplicate_events OR NOT is_valid) AS rows_dropped,
total_rows_processed - rows_dropped AS rows_passed,
coalesce((20000 * rows_passed + count(*)) // nullif(2 * count(*), 0) * 0.01, 0)::DECIMAL(5, 2) AS pass_rate_pct,
count(*) FILTER (null_critical_fields) AS null_critical_fields,
count(*) FILTER (invalid_event_type) AS invalid_event_type,
count(*) FILTER (bad_price) AS bad_price,
count(*) FILTER (out_of_range_timestamp) AS out_of_range_timestamp,
count(*) FILTER (duplicate_events) AS duplicate_events

SELECT * FROM raw_events
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY user_id, product_id, event_time, event_type)

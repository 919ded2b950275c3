-- Shared step. Columns: the four flags of a single raw event, and `is_valid`.
(
    event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR user_id IS NULL
    OR user_session IS NULL OR price IS NULL OR isnan(price)
) AS null_critical_fields,
(event_type IN ('view', 'cart', 'purchase')) IS NOT TRUE AS invalid_event_type,
(NOT isnan(price) AND (price <= 0 OR price > 50000)) IS TRUE AS bad_price,
(event_time NOT BETWEEN TIMESTAMP '2019-09-01' AND TIMESTAMP '2019-12-31') IS TRUE AS out_of_range_timestamp,
NOT (null_critical_fields OR invalid_event_type OR bad_price OR out_of_range_timestamp) AS is_valid

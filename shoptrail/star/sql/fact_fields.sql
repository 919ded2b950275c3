-- Shared step. Columns: an event in the shape of a fact.
strftime(event_time, '%Y%m%d%H')::BIGINT AS date_key, event_time, event_type, product_id, user_id,
user_session, price::VARCHAR::DECIMAL(10, 2) AS price

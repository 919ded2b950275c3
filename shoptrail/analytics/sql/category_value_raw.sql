SELECT category_code, sum(try_cast(price::VARCHAR AS DECIMAL(18, 2))) AS total_value
FROM raw_events
GROUP BY category_code

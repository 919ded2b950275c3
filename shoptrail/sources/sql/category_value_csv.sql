WITH {{sources/inbox_events}}
SELECT category_code, sum(try_cast(price::VARCHAR AS DECIMAL(18, 2))) AS total_value
FROM extracted
GROUP BY category_code

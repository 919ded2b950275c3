SELECT brand, count(*) AS total_events
FROM raw_events
WHERE brand IS NOT NULL
GROUP BY brand
ORDER BY total_events DESC, brand
LIMIT 10

WITH {{star/amount_rows}}
SELECT brand, sum(price) AS revenue
FROM amounts
WHERE event_type = 'purchase' AND brand IS NOT NULL
GROUP BY brand
ORDER BY revenue DESC, brand
LIMIT 10

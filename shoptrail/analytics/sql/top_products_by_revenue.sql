WITH {{star/amount_rows}}
SELECT product_id, sum(price) AS revenue
FROM amounts
WHERE event_type = 'purchase'
GROUP BY product_id
ORDER BY revenue DESC, product_id NULLS LAST
LIMIT 10

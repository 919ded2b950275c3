WITH {{star/amount_rows}}
SELECT category_code, sum(price) AS total_revenue
FROM amounts
WHERE event_type = 'purchase'
GROUP BY category_code
ORDER BY total_revenue DESC, category_code NULLS LAST
LIMIT 10

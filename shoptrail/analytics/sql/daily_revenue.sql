WITH {{star/amount_rows}}
SELECT event_time::DATE AS event_date, sum(price) AS daily_revenue
FROM amounts
WHERE event_type = 'purchase'
GROUP BY event_date
ORDER BY event_date NULLS LAST

WITH {{star/amount_rows}}
SELECT event_time::DATE AS event_date, event_type, count(*) AS total_events, sum(price) AS total_revenue
FROM amounts
GROUP BY event_date, event_type

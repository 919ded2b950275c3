SELECT year, month, count(*) AS purchases, sum(price) AS revenue
FROM wh_fact_events JOIN wh_dim_date USING (date_key)
WHERE event_type = 'purchase'
GROUP BY year, month

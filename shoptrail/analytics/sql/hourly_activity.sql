SELECT hour, count(*) AS total_events
FROM wh_fact_events JOIN wh_dim_date USING (date_key)
GROUP BY hour
ORDER BY hour

SELECT hour, count(*) AS purchase_count
FROM wh_fact_events JOIN wh_dim_date USING (date_key)
WHERE event_type = 'purchase'
GROUP BY hour
ORDER BY purchase_count DESC, hour

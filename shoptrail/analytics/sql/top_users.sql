SELECT user_id, count(*) AS total_events
FROM wh_fact_events
GROUP BY user_id
ORDER BY total_events DESC, user_id
LIMIT 10

WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, event_time::DATE AS day FROM wh_fact_events)
)
SELECT event_date,
    count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM active) JOIN active ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date

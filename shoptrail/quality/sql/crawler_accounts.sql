WITH bursts AS (
    SELECT user_id, event_time, event_type,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS events
    FROM wh_fact_events
)
SELECT user_id, max(events) AS peak_events, first(event_time ORDER BY events DESC, event_time) AS peak_at,
    count(*) AS total_events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM bursts
GROUP BY user_id
HAVING peak_events >= 20

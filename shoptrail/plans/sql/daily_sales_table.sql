SELECT event_time::DATE AS event_date, count(*) AS total_events,
    sum(try_cast(price::VARCHAR AS DECIMAL(18, 2))) AS total_revenue
FROM ({{star/distinct_events}})
WHERE event_type = 'purchase'
GROUP BY event_date

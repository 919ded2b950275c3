SELECT year(event_time)::SMALLINT AS year, month(event_time)::SMALLINT AS month, count(*) AS facts,
    min(event_time) AS first_time, max(event_time) AS last_time, sum(price) AS total_price
FROM wh_fact_events
GROUP BY ALL

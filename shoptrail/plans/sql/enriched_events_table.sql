SELECT * REPLACE (coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand),
    event_time::DATE AS event_date, hour(event_time)::INT AS event_hour, dayname(event_time) AS day_of_week
FROM ({{star/distinct_events}})

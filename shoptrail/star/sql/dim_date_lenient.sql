WITH {{star/clean_rows}}
SELECT {{star/calendar_fields}},
    dayofweek(event_hour)::SMALLINT AS day_of_week, (day_of_week IN (0, 6)) IS TRUE AS is_weekend
FROM (SELECT min(event_time) AS event_hour FROM clean GROUP BY date_trunc('hour', event_time))

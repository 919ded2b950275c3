WITH {{star/priced_rows}}
SELECT {{star/calendar_fields}},
    dayofweek(event_hour)::SMALLINT AS day_of_week, (day_of_week IN (0, 6)) IS TRUE AS is_weekend
FROM (SELECT DISTINCT date_trunc('hour', event_time) AS event_hour FROM priced)

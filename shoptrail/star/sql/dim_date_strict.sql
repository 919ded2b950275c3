WITH {{quality/gated_events}}
SELECT {{star/calendar_fields}},
    (isodow(event_hour) - 1)::SMALLINT AS day_of_week, day_of_week >= 5 AS is_weekend
FROM (SELECT DISTINCT date_trunc('hour', event_time) AS event_hour FROM passed)

SELECT event_type, count(*) AS total_events FROM wh_fact_events GROUP BY event_type

SELECT event_id, run_id, first(event_id) OVER copies AS kept_event_id, first(run_id) OVER copies AS kept_run_id
FROM wh_fact_events
WINDOW copies AS (PARTITION BY user_id, product_id, event_time, event_type ORDER BY event_id)
QUALIFY event_id <> kept_event_id

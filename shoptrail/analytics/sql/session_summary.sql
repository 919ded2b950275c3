SELECT user_id, user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_sec, count(*) AS events,
    {{analytics/stage_totals}}
FROM wh_fact_events
GROUP BY user_id, user_session

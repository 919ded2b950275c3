SELECT day_of_week, hour, count(DISTINCT user_id) AS users, {{analytics/stage_totals}},
    (20000 * purchases + views) // nullif(2 * views, 0) * 0.01 AS conversion_pct
FROM wh_fact_events JOIN wh_dim_date USING (date_key)
GROUP BY day_of_week, hour

SELECT p.event_id, p.user_id, p.product_id, count(v.event_id) AS prior_views,
    first(v.event_id ORDER BY v.event_time DESC, v.event_id DESC) AS last_view_event_id,
    (epoch_us(p.event_time) - epoch_us(min(v.event_time))) // 1000000 AS seconds_since_first_view,
    (epoch_us(p.event_time) - epoch_us(max(v.event_time))) // 1000000 AS seconds_since_last_view
FROM wh_fact_events p
    LEFT JOIN wh_fact_events v ON v.event_type = 'view' AND v.user_id = p.user_id
        AND v.product_id = p.product_id AND v.event_time <= p.event_time
WHERE p.event_type = 'purchase'
GROUP BY p.event_id, p.user_id, p.product_id, p.event_time

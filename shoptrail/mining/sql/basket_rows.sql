contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, user_session) AS basket, product_id
    FROM wh_fact_events
    WHERE event_type = 'purchase'
)

WITH buyers AS (
    SELECT user_id,
        ((SELECT max(event_time)::DATE FROM wh_fact_events) - max(event_time)::DATE)::INT AS recency_days,
        count(DISTINCT user_session) AS frequency, sum(price) AS monetary
    FROM wh_fact_events
    WHERE event_type = 'purchase'
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers

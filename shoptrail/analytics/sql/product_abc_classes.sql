WITH ranked AS (
    SELECT product_id, revenue, row_number() OVER best AS position, sum(revenue) OVER best AS cumulative_revenue
    FROM (SELECT product_id, sum(price) AS revenue FROM wh_fact_events WHERE event_type = 'purchase' GROUP BY ALL)
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT *,
    CASE
        WHEN (cumulative_revenue - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
        WHEN (cumulative_revenue - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked

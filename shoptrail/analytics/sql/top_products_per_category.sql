WITH sold AS (
    SELECT category_id, product_id, brand, sum(price) AS revenue, (revenue * 100)::HUGEINT AS cents
    FROM wh_fact_events JOIN wh_dim_product USING (product_id)
    WHERE event_type = 'purchase'
    GROUP BY category_id, product_id, brand
),
ranked AS (
    SELECT *, sum(cents) OVER (PARTITION BY category_id) AS whole,
        (row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id))::INT AS position
    FROM sold
)
SELECT category_id, position, product_id, brand, revenue,
    (sign(cents * whole) * ((20000 * abs(cents) + abs(whole)) // nullif(2 * abs(whole), 0)))::BIGINT * 0.01
        AS share_pct
FROM ranked
WHERE position <= 10

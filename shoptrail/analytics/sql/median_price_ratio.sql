WITH middle AS (
    SELECT category_id, event_type, (price * 100)::BIGINT AS cents
    FROM wh_fact_events JOIN wh_dim_product USING (product_id)
    WHERE event_type IN ('view', 'purchase')
    QUALIFY row_number() OVER (PARTITION BY category_id, event_type ORDER BY price) - 1
        = count(*) OVER (PARTITION BY category_id, event_type) // 2
),
medians AS (
    SELECT category_id, max(cents) FILTER (event_type = 'view') AS seen,
        max(cents) FILTER (event_type = 'purchase') AS paid
    FROM middle
    GROUP BY category_id
)
SELECT category_id, seen * 0.01 AS view_median, paid * 0.01 AS purchase_median,
    sign(seen) * sign(paid) * ((200 * abs(seen) + abs(paid)) // nullif(2 * abs(paid), 0)) * 0.01 AS ratio
FROM medians

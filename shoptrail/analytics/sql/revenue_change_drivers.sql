WITH sales AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, category_id, product_id,
        count(*) AS units, sum(price) AS revenue
    FROM wh_fact_events JOIN wh_dim_product USING (product_id)
    WHERE event_type = 'purchase'
    GROUP BY ALL
),
compared AS (
    SELECT month_start, category_id, a.revenue AS earlier, b.revenue AS later,
        (b.units - a.units) * (a.revenue * 100)::HUGEINT AS cents,
        sign(cents) * ((2 * abs(cents) + a.units) // (2 * a.units))::DECIMAL(20, 0) * 0.01 AS volume
    FROM (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM sales) a
        FULL JOIN sales b USING (month_start, category_id, product_id)
)
SELECT month_start, category_id,
    coalesce(sum(earlier), 0) AS previous_revenue,
    coalesce(sum(later), 0) AS revenue,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) AS gained_revenue,
    coalesce(sum(earlier) FILTER (later IS NULL), 0) AS lost_revenue,
    coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(later - earlier - volume), 0) AS price_effect
FROM compared
WHERE month_start > (SELECT min(month_start) FROM sales) AND month_start <= (SELECT max(month_start) FROM sales)
GROUP BY ALL

WITH {{quality/gated_events}},
purchases AS (
    SELECT *, try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS amount, is_valid AND NOT duplicate_events AS passes
    FROM flagged WHERE event_type = 'purchase'
)
SELECT event_time::DATE AS event_date,
    count(*) AS lenient_purchases,
    count(*) FILTER (passes) AS strict_purchases,
    sum(amount) AS lenient_revenue,
    coalesce(sum(amount) FILTER (passes), 0) AS strict_revenue,
    coalesce(sum(amount) FILTER (is_valid AND duplicate_events), 0) AS duplicate_revenue,
    coalesce(sum(amount) FILTER (NOT is_valid), 0) AS invalid_revenue
FROM purchases
WHERE amount IS NOT NULL
GROUP BY event_date

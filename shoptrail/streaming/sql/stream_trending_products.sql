WITH windowed AS (
    SELECT product_id,
        time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM raw_events
    WHERE event_type = 'view' AND event_time IS NOT NULL AND product_id IS NOT NULL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS position,
    product_id, count(*) AS views
FROM windowed
GROUP BY window_start, product_id
QUALIFY position <= 10

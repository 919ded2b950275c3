WITH changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time, event_id) AS is_new
    FROM wh_fact_events
),
versions AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY product_id ORDER BY event_time, event_id) AS version
    FROM changes
)
SELECT product_id, version, price, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*) AS events
FROM versions
GROUP BY product_id, version, price

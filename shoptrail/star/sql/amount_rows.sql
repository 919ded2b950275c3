-- Shared step. The raw events with a price in cents that can be summed.
amounts AS (
    SELECT * FROM (SELECT * REPLACE (try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price) FROM raw_events)
    WHERE price IS NOT NULL
)

-- Shared step. The raw events with a price in cents that the warehouse can hold.
priced AS (
    SELECT * FROM (SELECT * REPLACE (try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price) FROM raw_events)
    WHERE price IS NOT NULL
)

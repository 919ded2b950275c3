-- Shared step. The raw events that have a price.
clean AS (SELECT * FROM raw_events WHERE NOT isnan(price))

WITH copies AS (
    SELECT source_file, event_type,
        first(source_file) OVER (PARTITION BY user_id, product_id, event_time, event_type ORDER BY row_seq)
            AS first_source_file
    FROM raw_events
)
SELECT source_file, first_source_file, count(*) AS repeats, count(*) FILTER (event_type = 'purchase') AS purchases
FROM copies
WHERE source_file <> first_source_file
GROUP BY source_file, first_source_file

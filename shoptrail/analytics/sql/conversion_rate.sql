WITH {{star/clean_rows}}
SELECT nullif(count(*) FILTER (event_type = 'view'), 0) AS views,
    nullif(count(*) FILTER (event_type = 'purchase'), 0) AS purchases,
    (20000 * purchases + views) // (2 * views) * 0.01 AS conversion_rate_percent
FROM clean

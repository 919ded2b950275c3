WITH delays AS (
    SELECT source_file,
        (epoch_us(max(event_time) OVER (PARTITION BY source_file ORDER BY row_seq)) - epoch_us(event_time))
            // 1000000 AS delay
    FROM raw_events
    WHERE event_time BETWEEN TIMESTAMP '2019-09-01' AND TIMESTAMP '2019-12-31'
)
SELECT source_file, count(*) AS timed_rows, count(*) FILTER (delay > 0) AS late_rows,
    count(*) FILTER (delay > 3600) AS late_over_hour, count(*) FILTER (delay > 86400) AS late_over_day,
    max(delay) AS max_delay_sec
FROM delays
GROUP BY source_file

WITH {{quality/gated_events}},
counts AS (
    SELECT date_trunc('hour', event_time) AS event_hour, event_type, count(*) AS events
    FROM (SELECT event_time, event_type FROM passed UNION ALL SELECT event_time, event_type FROM wh_fact_events)
    GROUP BY ALL
),
histories AS (
    SELECT hours.event_hour, types.event_type,
        median(coalesce(events, 0))::BIGINT AS expected,
        greatest(mad(coalesce(events, 0)::DOUBLE), 1)::BIGINT AS spread
    FROM generate_series(TIMESTAMP '2019-09-22', TIMESTAMP '2019-12-30 23:00:00', INTERVAL 1 HOUR) hours(event_hour)
        CROSS JOIN (VALUES ('view'), ('cart'), ('purchase')) types(event_type)
        CROSS JOIN generate_series(1, 21) back(days)
        LEFT JOIN counts
            ON counts.event_type = types.event_type AND counts.event_hour = hours.event_hour - to_days(days::INT)
    GROUP BY ALL
)
SELECT event_hour, event_type, coalesce(events, 0) AS events, expected, spread,
    CASE
        WHEN coalesce(events, 0) > expected + 5 * spread THEN 'spike'
        WHEN coalesce(events, 0) < expected - 5 * spread THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM histories LEFT JOIN counts USING (event_hour, event_type)

WITH {{star/clean_rows}},
stages AS (
    SELECT 'raw' AS stage, event_type FROM raw_events
    UNION ALL SELECT 'clean', event_type FROM clean
    UNION ALL SELECT 'enriched', event_type FROM ({{star/distinct_events}})
)
SELECT stage, event_type, count(*) AS total_events FROM stages GROUP BY stage, event_type

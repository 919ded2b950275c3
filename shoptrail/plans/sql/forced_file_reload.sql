WITH incoming AS (SELECT * FROM raw_events),
runs AS (
    SELECT source_file, row_number() OVER (ORDER BY min(row_seq)) AS run_id
    FROM raw_events
    WHERE source_file IN (SELECT source_file FROM wh_load_log WHERE status = 'success')
    GROUP BY source_file
),
{{plans/file_by_file_load}},
old_facts AS (SELECT source_file, event_type, price FROM wh_fact_events LEFT JOIN wh_load_log USING (run_id)),
states AS (
    SELECT 'before' AS state, * FROM old_facts
    UNION ALL SELECT 'after', * FROM old_facts ANTI JOIN runs USING (source_file)
    UNION ALL SELECT 'after', source_file, event_type, price FROM new_facts
    UNION ALL SELECT 'reloaded', source_file, NULL, NULL FROM runs
)
SELECT source_file, bool_or(state = 'reloaded') AS reloaded,
    count(*) FILTER (state = 'before') AS facts_before,
    count(*) FILTER (state = 'after') AS facts_after,
    coalesce(sum(price) FILTER (state = 'before' AND event_type = 'purchase'), 0) AS revenue_before,
    coalesce(sum(price) FILTER (state = 'after' AND event_type = 'purchase'), 0) AS revenue_after
FROM states
GROUP BY source_file

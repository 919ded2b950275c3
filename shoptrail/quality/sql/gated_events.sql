-- Shared step. All raw events as `flagged`, and those that `passed` as one batch.
flagged AS (
    SELECT *, {{quality/row_flags}},
        row_number() OVER (PARTITION BY user_id, product_id, event_time, event_type ORDER BY row_seq) > 1
            AS duplicate_events
    FROM raw_events
),
passed AS (
    SELECT * FROM raw_events
    WHERE row_seq IN (SELECT row_seq FROM flagged WHERE is_valid AND NOT duplicate_events)
)

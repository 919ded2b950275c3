-- Shared step. Each file's verdict, and the `extracted` events of the accepted ones.
{{sources/inbox_records}},
checks AS (
    SELECT source_file,
        coalesce(array_to_string([
            wanted FOR wanted IN [
                'brand', 'category_code', 'category_id', 'event_time', 'event_type', 'price',
                'product_id', 'user_id', 'user_session'
            ] IF NOT list_contains(header, wanted)
        ], ','), '') AS missing_columns,
        (SELECT count(*) FROM records r WHERE r.source_file = h.source_file AND is_kept) AS rows_extracted,
        (SELECT count(*) FROM records r WHERE r.source_file = h.source_file AND NOT is_kept) AS lines_skipped
    FROM headers h
),
verdicts AS (
    SELECT *,
        CASE
            WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN rows_extracted = 0 THEN 'no_data'
            WHEN source_file IN (
                SELECT source_file FROM cells
                WHERE column_name IN ('product_id', 'category_id', 'user_id') AND kind <> 'bigint'
                    OR column_name = 'price' AND kind NOT IN ('bigint', 'double')
                    OR column_name = 'event_time' AND kind <> 'timestamp'
            ) THEN 'bad_value'
            ELSE 'accepted'
        END AS verdict
    FROM checks
),
extracted AS (
    SELECT source_file, line_seq AS row_seq,
        try_cast(replace(texts[list_position(header, 'event_time')], ' UTC', '') AS TIMESTAMP) AS event_time,
        texts[list_position(header, 'event_type')] AS event_type,
        try_cast(texts[list_position(header, 'product_id')] AS BIGINT) AS product_id,
        try_cast(texts[list_position(header, 'category_id')] AS BIGINT) AS category_id,
        texts[list_position(header, 'category_code')] AS category_code,
        texts[list_position(header, 'brand')] AS brand,
        try_cast(texts[list_position(header, 'price')] AS DOUBLE) AS price,
        try_cast(texts[list_position(header, 'user_id')] AS BIGINT) AS user_id,
        texts[list_position(header, 'user_session')] AS user_session
    FROM records JOIN verdicts USING (source_file)
    WHERE is_kept AND verdict = 'accepted'
)

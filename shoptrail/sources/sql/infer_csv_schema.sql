WITH {{sources/inbox_records}},
header_fields AS (
    SELECT source_file, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
    FROM headers
)
SELECT source_file, position::INT AS position, column_name,
    CASE
        WHEN bool_and(kind = 'bigint') THEN 'bigint'
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        WHEN bool_and(kind = 'timestamp') THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(line_seq) - count(text) AS null_values
FROM header_fields LEFT JOIN cells USING (source_file, position, column_name)
GROUP BY source_file, position, column_name

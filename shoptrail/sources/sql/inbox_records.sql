-- Shared step. The inbox's lines as `headers`, `records` and their classified `cells`.
inbox AS (
    SELECT substr(file_path, 7) AS source_file, line_seq, line_text,
        row_number() OVER (PARTITION BY file_path ORDER BY line_seq) AS line_no,
        [
            CASE WHEN cell LIKE '"%",' THEN replace(cell[2:-3], '""', '"') ELSE cell[:-2] END
            FOR cell IN regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^,]*),')
        ] AS fields
    FROM csv_lines
    WHERE regexp_full_match(file_path, 'inbox/[^/]*\.csv')
),
headers AS (SELECT source_file, fields AS header FROM inbox WHERE line_no = 1),
records AS (
    SELECT source_file, line_seq, line_no, line_text, header, len(fields) AS found,
        len(fields) <= len(header) AS is_kept,
        [
            CASE WHEN cell NOT IN (
                '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN cell END
            FOR cell IN fields
        ] AS texts
    FROM inbox JOIN headers USING (source_file)
    WHERE line_no > 1 AND line_text <> ''
),
cells AS (
    SELECT source_file, line_seq, position, column_name, texts[position] AS text,
        CASE
            WHEN text IS NULL THEN NULL
            WHEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') THEN 'double'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?( UTC)?')
                AND try_cast(replace(text, ' UTC', '') AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
            ELSE 'string'
        END AS kind
    FROM (
        SELECT *, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
        FROM records WHERE is_kept
    )
)

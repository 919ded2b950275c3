WITH {{quality/gated_events}}
SELECT category_id, category_code,
    CASE WHEN category_code IS NULL THEN 'unknown' ELSE split_part(category_code, '.', 1) END AS main_category,
    CASE WHEN contains(category_code, '.') THEN substr(category_code, strpos(category_code, '.') + 1) END
        AS sub_category
FROM passed
WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY row_seq) = 1

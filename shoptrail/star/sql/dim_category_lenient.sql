WITH {{star/clean_rows}}
SELECT DISTINCT category_id, category_code,
    split_part(category_code, '.', 1) AS main_category, split_part(category_code, '.', 2) AS sub_category
FROM clean
WHERE category_id IS NOT NULL AND category_code IS NOT NULL

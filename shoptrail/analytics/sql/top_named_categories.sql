SELECT * FROM ({{analytics/top_categories_by_revenue}})
WHERE category_code IS NOT NULL
ORDER BY total_revenue DESC, category_code

WITH {{star/priced_rows}}
SELECT product_id, min(category_id) AS category_id, min(brand) AS brand, max(price) AS base_price
FROM priced
WHERE product_id IS NOT NULL
GROUP BY product_id

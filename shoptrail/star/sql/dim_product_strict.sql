WITH {{quality/gated_events}}
SELECT product_id, category_id, brand, price::VARCHAR::DECIMAL(10, 2) AS base_price
FROM passed
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price DESC, row_seq DESC) = 1
    AND category_id IS NOT NULL

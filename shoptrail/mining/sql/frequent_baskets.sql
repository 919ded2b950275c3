WITH RECURSIVE {{mining/basket_rows}},
bundles AS (
    SELECT basket, [product_id] AS ids FROM contents
    UNION ALL
    SELECT basket, list_append(ids, product_id)
    FROM bundles JOIN contents USING (basket)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 3
)
SELECT array_to_string(ids, ',') AS products, len(ids)::INT AS set_size, count(*) AS baskets
FROM bundles
WHERE len(ids) > 1
GROUP BY ids

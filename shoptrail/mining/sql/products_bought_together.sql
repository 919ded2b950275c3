WITH {{mining/basket_rows}},
held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM contents)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets, baskets / a.holders AS confidence,
    confidence / (b.holders / (SELECT max(basket) FROM contents)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING baskets >= 2

WITH {{star/clean_rows}}
SELECT product_id, count(*) AS views
FROM clean
WHERE event_type = 'view'
GROUP BY product_id
ORDER BY views DESC, product_id NULLS LAST
LIMIT 10

WITH {{star/clean_rows}}
SELECT avg(price) AS average_price FROM clean

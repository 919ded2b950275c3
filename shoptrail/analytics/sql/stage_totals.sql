-- Shared step. Columns: a group's events per stage and its purchase revenue.
count(*) FILTER (event_type = 'view') AS views,
count(*) FILTER (event_type = 'cart') AS carts,
count(*) FILTER (event_type = 'purchase') AS purchases,
coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue

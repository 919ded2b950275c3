WITH RECURSIVE steps AS (
    SELECT dense_rank() OVER (ORDER BY user_id, user_session) AS trail, category_id,
        row_number() OVER in_order AS step
    FROM wh_fact_events JOIN wh_dim_product USING (product_id)
    WINDOW in_order AS (PARTITION BY user_id, user_session ORDER BY event_time, event_id)
    QUALIFY category_id IS DISTINCT FROM lag(category_id) OVER in_order
),
walks AS (
    SELECT trail, [category_id] AS ids, min(step) AS reached FROM steps GROUP BY trail, category_id
    UNION ALL
    SELECT trail, list_append(ids, category_id), min(step)
    FROM walks JOIN steps USING (trail)
    WHERE step > reached AND len(ids) < 4
    GROUP BY trail, ids, category_id
    QUALIFY count(*) OVER (PARTITION BY ids, category_id) >= (SELECT greatest(5, max(trail) / 200) FROM steps)
)
SELECT array_to_string(ids, '>') AS path, len(ids)::INT AS path_length, count(*) AS sessions
FROM walks
WHERE len(ids) > 1
GROUP BY ids

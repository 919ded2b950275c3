WITH {{star/clean_rows}}
SELECT user_id, count(*) AS total_events
FROM clean
GROUP BY user_id
ORDER BY total_events DESC, user_id NULLS LAST
LIMIT 10

SELECT brand, count(*) AS total_events
FROM ({{plans/enriched_events_table}})
GROUP BY brand
ORDER BY total_events DESC, brand
LIMIT 10

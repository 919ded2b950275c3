WITH {{sources/inbox_events}}
SELECT source_file, 'rows' AS measure, NULL::VARCHAR AS label, count(*)::DOUBLE AS value
FROM extracted GROUP BY source_file
UNION ALL
SELECT source_file, 'average_price', NULL, avg(price) FROM extracted GROUP BY source_file
UNION ALL
SELECT source_file, 'event_type', event_type, count(*) FROM extracted GROUP BY source_file, event_type
UNION ALL
SELECT source_file, 'top_brand', brand, count(*)
FROM extracted WHERE brand IS NOT NULL GROUP BY source_file, brand
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, brand) <= 10

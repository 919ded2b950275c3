WITH bars(chart, label, value) AS (
    SELECT 'category_revenue', * FROM ({{analytics/top_named_categories}})
    UNION ALL SELECT 'brand_revenue', * FROM ({{analytics/top_brands_by_revenue}})
    UNION ALL SELECT 'event_types', event_type, total_events FROM ({{analytics/event_type_totals}})
)
SELECT chart, (row_number() OVER (PARTITION BY chart ORDER BY value DESC, label NULLS LAST))::INT AS position,
    label, value
FROM bars
UNION ALL
SELECT 'daily_revenue', (row_number() OVER (ORDER BY event_date NULLS LAST))::INT, event_date::VARCHAR, daily_revenue
FROM ({{analytics/daily_revenue}})

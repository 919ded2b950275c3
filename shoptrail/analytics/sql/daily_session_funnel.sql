SELECT started_at::DATE AS event_date, count(*) AS sessions,
    count(*) FILTER (events = 1) AS bounces,
    count(*) FILTER (carts > 0) AS carting_sessions,
    count(*) FILTER (purchases > 0) AS buying_sessions,
    (20000 * buying_sessions + sessions) // (2 * sessions) * 0.01 AS conversion_pct,
    sign(sum(revenue)) * ((abs(200 * sum(revenue))::BIGINT + buying_sessions) // nullif(2 * buying_sessions, 0))
        * 0.01 AS basket_value
FROM ({{analytics/session_summary}})
GROUP BY event_date

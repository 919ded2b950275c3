SELECT event_time::DATE AS event_date, product_id, event_type,
    count(*) FILTER (NOT erased) AS kept_events,
    coalesce(sum(price) FILTER (NOT erased), 0) AS kept_value,
    count(*) FILTER (erased) AS erased_events,
    coalesce(sum(price) FILTER (erased), 0) AS erased_value
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY user_id) < max(event_time) OVER () - INTERVAL 720 HOUR AS erased
    FROM wh_fact_events
)
GROUP BY ALL

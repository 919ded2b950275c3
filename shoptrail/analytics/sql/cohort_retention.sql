WITH active AS (
    SELECT DISTINCT grain, user_id, date_trunc(grain, event_time)::DATE AS period
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM wh_fact_events)
),
cohorts AS (SELECT *, min(period) OVER (PARTITION BY grain, user_id) AS cohort FROM active),
sizes AS (SELECT grain, cohort, count(DISTINCT user_id) AS cohort_size FROM cohorts GROUP BY grain, cohort)
SELECT grain, cohort, date_sub(grain, cohort, period)::INT AS period_offset, count(*) AS active_users, cohort_size,
    (20000 * active_users + cohort_size) // (2 * cohort_size) * 0.01 AS retention_pct
FROM cohorts JOIN sizes USING (grain, cohort)
GROUP BY grain, cohort, period, cohort_size

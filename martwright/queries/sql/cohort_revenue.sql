WITH weekly AS (
    SELECT date_trunc('week', acquired_at)::DATE AS cohort_week, media_source,
           date_diff('second', acquired_at, order_created_at) // 604800 AS age_week, sum(usd) AS usd
    FROM counted_orders
    GROUP BY ALL
), cohorts AS (
    SELECT date_trunc('week', acquired_at)::DATE AS cohort_week, media_source, count(*) AS cohort_users
    FROM first_visits
    GROUP BY ALL
), ages AS (
    SELECT cohort_week, media_source, unnest(generate_series(0, coalesce(max(age_week), 0)))::INT AS age_week,
           cohort_users
    FROM cohorts
    LEFT JOIN weekly USING (cohort_week, media_source)
    GROUP BY cohort_week, media_source, cohort_users
)
SELECT a.*, coalesce(usd, 0)::DECIMAL(18,2) AS net_usd,
       sum(net_usd) OVER (PARTITION BY cohort_week, media_source ORDER BY age_week)::DECIMAL(18,2) AS cumulative_usd,
       cumulative_usd / cohort_users AS usd_per_user
FROM ages a
LEFT JOIN weekly USING (cohort_week, media_source, age_week)

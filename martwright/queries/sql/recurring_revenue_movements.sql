-- Every subscription is valued at the end of every week.
WITH periods AS (
    SELECT order_id, try_cast(regexp_extract(product ->> '$.period_days', '^-?\d+$') AS INT)::BIGINT AS period_days
    FROM subscription_order_lines JOIN subscription_documents USING (event_id)
    WHERE raw_status IN ('auth_ok', 'settle_ok', 'partial_settled', 'approved')
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_created_at DESC, event_id, invoice_id, order_key) = 1
), payments AS (
    SELECT subscription_id, order_id, order_created_at, period_days, date_trunc('week', order_created_at) AS paid_week,
           (round(order_converted_amt * 100)::BIGINT * 60 + period_days) // (2 * period_days) * 0.01 AS worth
    FROM subscription_orders JOIN periods USING (order_id)
    WHERE order_status = 'approved' AND subscription_id IS NOT NULL AND order_created_at IS NOT NULL
      AND order_converted_amt > 0 AND period_days > 0
), weeks AS (
    SELECT unnest(generate_series(min(paid_week), max(paid_week), INTERVAL 7 DAY))::DATE AS week_start FROM payments
), valued AS (
    SELECT subscription_id, week_start,
           first(CASE WHEN epoch(week_start + 7) - epoch(order_created_at) <= period_days * 86400 THEN worth ELSE 0 END
                 ORDER BY order_created_at DESC, order_id DESC) AS value
    FROM weeks JOIN payments ON paid_week <= week_start
    GROUP BY ALL
), moved AS (
    SELECT week_start, value, lag(value, 1, 0) OVER earlier AS previous, value - previous AS change,
           CASE WHEN change = 0 THEN NULL
                WHEN previous = 0 THEN if(sum(value) OVER earlier > value, 'returning', 'new')
                WHEN value = 0 THEN 'churned'
                ELSE if(change > 0, 'expanded', 'contracted') END AS movement
    FROM valued
    WINDOW earlier AS (PARTITION BY subscription_id ORDER BY week_start)
)
SELECT week_start, coalesce(sum(previous), 0)::DECIMAL(18,2) AS opening_usd,
       sum(if(movement = 'new', change, 0))::DECIMAL(18,2) AS new_usd,
       sum(if(movement = 'expanded', change, 0))::DECIMAL(18,2) AS expanded_usd,
       sum(if(movement = 'contracted', change, 0))::DECIMAL(18,2) AS contracted_usd,
       sum(if(movement = 'churned', change, 0))::DECIMAL(18,2) AS churned_usd,
       sum(if(movement = 'returning', change, 0))::DECIMAL(18,2) AS returning_usd,
       coalesce(sum(value), 0)::DECIMAL(18,2) AS closing_usd,
       count(*) FILTER (movement = 'new') AS new_subscriptions,
       count(*) FILTER (movement = 'expanded') AS expanded_subscriptions,
       count(*) FILTER (movement = 'contracted') AS contracted_subscriptions,
       count(*) FILTER (movement = 'churned') AS churned_subscriptions,
       count(*) FILTER (movement = 'returning') AS returning_subscriptions
FROM weeks LEFT JOIN moved USING (week_start)
GROUP BY week_start

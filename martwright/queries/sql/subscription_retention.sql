WITH numbered AS (
    SELECT date_trunc('week', first(order_created_at) OVER paid)::DATE AS cohort_week,
           first(product_name) OVER paid AS product_name, (row_number() OVER paid)::INT AS payment_number
    FROM subscription_orders
    WHERE order_status = 'approved' AND subscription_id IS NOT NULL AND order_id IS NOT NULL
      AND order_created_at IS NOT NULL
    WINDOW paid AS (PARTITION BY subscription_id ORDER BY order_created_at, order_id)
)
SELECT cohort_week, product_name, payment_number, count(*) AS subscriptions,
       count(*) / max(count(*)) OVER (PARTITION BY cohort_week, product_name) AS retention
FROM numbered
GROUP BY cohort_week, product_name, payment_number

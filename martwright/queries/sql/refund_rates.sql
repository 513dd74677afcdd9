WITH refunds AS (
    SELECT order_id, min(order_created_at) AS refunded_at, true AS is_refunded
    FROM marketing_orders
    WHERE order_status = 'refunded'
    GROUP BY order_id
)
SELECT product_name, order_payment_method, order_country, count(*) AS approved_orders,
       count(is_refunded) AS refunded_orders, refunded_orders / approved_orders AS refund_rate,
       median(date_diff('second', order_created_at, refunded_at)::DOUBLE) AS median_wait_seconds
FROM marketing_orders
LEFT JOIN refunds USING (order_id)
WHERE order_status = 'approved' AND order_id IS NOT NULL
GROUP BY product_name, order_payment_method, order_country

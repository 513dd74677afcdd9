-- What each buyer paid in their first two weeks.
SELECT user_id, first_order_at,
       coalesce(sum(order_converted_amt::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS actual_usd
FROM (SELECT *, min(order_created_at) OVER (PARTITION BY user_id) AS first_order_at
      FROM marketing_orders
      WHERE order_status = 'approved' AND order_id IS NOT NULL AND user_id IS NOT NULL)
WHERE order_created_at < first_order_at + INTERVAL 336 HOUR
GROUP BY ALL

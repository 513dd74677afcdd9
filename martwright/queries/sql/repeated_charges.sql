SELECT order_created_at, order_id, channel, user_id, product_name, order_original_amt, order_original_currency,
       lag(order_id) OVER alike AS previous_order_id,
       date_diff('second', lag(order_created_at) OVER alike, order_created_at) AS seconds_after
FROM marketing_orders
WHERE order_status = 'approved' AND order_original_amt > 0
  AND user_id IS NOT NULL AND order_id IS NOT NULL AND order_created_at IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, product_name, order_original_amt, order_original_currency
                 ORDER BY order_created_at, order_id, channel)
QUALIFY seconds_after <= 86400

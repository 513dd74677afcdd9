SELECT channel, order_id, order_status, order_created_at, order_country, order_original_amt, order_original_currency,
       order_converted_amt, subscription_id
FROM marketing_orders

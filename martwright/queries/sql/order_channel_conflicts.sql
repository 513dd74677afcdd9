SELECT order_id, order_status,
       string_agg(channel, ',' ORDER BY list_position(['card', 'apm', 'subscription'], channel)) AS channels,
       split_part(channels, ',', 1) AS winner,
       count(DISTINCT (order_original_amt, order_original_currency)) > 1 AS amount_differs,
       count(DISTINCT [user_id]) > 1 AS user_differs, count(DISTINCT [product_name]) > 1 AS product_differs,
       date_diff('second', min(order_created_at), max(order_created_at)) AS seconds_apart
FROM (SELECT * FROM gateway_orders UNION ALL BY NAME SELECT 'subscription' AS channel, * FROM subscription_orders)
WHERE order_id IS NOT NULL
GROUP BY order_id, order_status
HAVING count(*) > 1

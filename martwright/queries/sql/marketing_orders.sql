(SELECT *
 FROM (SELECT * FROM gateway_orders UNION ALL BY NAME SELECT 'subscription' AS channel, * FROM subscription_orders)
 QUALIFY row_number() OVER (
     PARTITION BY order_id, order_status ORDER BY list_position(['card', 'apm', 'subscription'], channel)) = 1)
UNION ALL BY NAME
SELECT 'store' AS channel, * FROM store_orders

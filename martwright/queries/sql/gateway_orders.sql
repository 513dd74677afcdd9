-- Card and alternative-payment orders with their gaps filled.
SELECT g.* REPLACE (coalesce(g.product_name, s.product_name) AS product_name,
                    coalesce(g.product_type, s.product_type) AS product_type,
                    coalesce(g.user_id, s.user_id) AS user_id)
FROM web_order_states g
LEFT JOIN fallback_orders s ON s.order_id = g.order_id AND s.order_status = g.order_status
WHERE g.channel <> 'subscription'

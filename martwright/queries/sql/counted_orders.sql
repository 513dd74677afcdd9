-- The orders placed since their user was acquired; refunds have negative dollars.
SELECT f.*, order_created_at, order_status = 'approved' AND order_original_amt > 0 AS is_purchase,
       coalesce(order_converted_amt, 0)::DECIMAL(18,2) * CASE WHEN order_status = 'approved' THEN 1 ELSE -1 END AS usd
FROM first_visits f
JOIN marketing_orders USING (user_id)
WHERE order_id IS NOT NULL AND order_created_at >= acquired_at

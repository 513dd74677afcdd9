-- The orders that the refund model scores, and whether they were refunded.
SELECT channel, order_id,
       EXISTS (SELECT 1 FROM marketing_orders r WHERE r.order_id = o.order_id AND r.order_status = 'refunded')
           AS refunded
FROM marketing_orders o
WHERE order_status = 'approved' AND order_id IS NOT NULL AND order_created_at >= '2025-04-08'

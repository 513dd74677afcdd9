SELECT f.*, count(*) FILTER (is_purchase) AS purchases, min(order_created_at) FILTER (is_purchase) AS first_purchase_at,
       coalesce(sum(usd), 0)::DECIMAL(18,2) AS net_usd
FROM first_visits f
LEFT JOIN counted_orders USING (user_id)
GROUP BY ALL

WITH costs AS (
    SELECT campaign_id, sum(spend_usd)::DECIMAL(18,2) AS cost FROM campaign_daily_roas GROUP BY ALL HAVING cost > 0
), running AS (
    SELECT campaign_id, order_created_at::DATE AS order_day,
           sum(usd) OVER (PARTITION BY campaign_id ORDER BY order_day) AS so_far
    FROM counted_orders
)
SELECT c.campaign_id, cost AS spend_usd, count(user_id) AS acquired_users, count(first_purchase_at) AS buyers,
       coalesce(sum(net_usd), 0)::DECIMAL(18,2) AS net_usd, cost / nullif(buyers, 0) AS cost_per_buyer,
       (SELECT min(order_day) FROM running r WHERE r.campaign_id = c.campaign_id AND so_far >= cost) AS payback_date
FROM costs c
LEFT JOIN user_acquisition USING (campaign_id)
GROUP BY c.campaign_id, cost

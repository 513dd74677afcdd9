SELECT grouping(order_week, channel, product_type, order_country)::INT AS rolled_up,
       order_week, channel, product_type, order_country,
       count(*) FILTER (is_approved) AS approved_orders, count(*) FILTER (NOT is_approved) AS refunded_orders,
       coalesce(sum(usd) FILTER (is_approved), 0)::DECIMAL(18,2) AS gross_usd,
       coalesce(sum(usd) FILTER (NOT is_approved), 0)::DECIMAL(18,2) AS refunded_usd,
       (gross_usd - refunded_usd)::DECIMAL(18,2) AS net_usd,
       count(*) - count(usd) AS unconverted_rows, count(DISTINCT user_id) FILTER (is_approved) AS buyers
FROM (SELECT *, date_trunc('week', order_created_at)::DATE AS order_week, order_status = 'approved' AS is_approved,
             order_converted_amt::DECIMAL(18,2) AS usd
      FROM marketing_orders
      WHERE order_created_at IS NOT NULL)
GROUP BY CUBE (order_week, channel, product_type, order_country)
HAVING count(*) > 0

-- Needs the user dimension as a table dim_user.
SELECT channel, order_id, order_status, order_created_at, o.user_id, order_converted_amt::DECIMAL(18,2) AS usd_amt,
       valid_from AS version_from, gender, country AS user_country, relationship_status, utc_timezone
FROM marketing_orders o
LEFT JOIN (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY user_id) AS is_first FROM dim_user) d
  ON d.user_id::VARCHAR = o.user_id AND (is_first OR valid_from <= order_created_at) AND order_created_at <= valid_to
WHERE order_id IS NOT NULL AND is_test IS NOT TRUE

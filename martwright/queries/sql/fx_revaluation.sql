SELECT order_id, order_status, order_created_at, order_original_currency, order_original_amt,
       order_converted_amt::DECIMAL(18,2) AS booked_usd, rate_date,
       (order_original_amt / rate)::VARCHAR::DECIMAL(18,2) AS revalued_usd,
       (revalued_usd - booked_usd)::DECIMAL(18,2) AS difference_usd
FROM marketing_orders
ASOF LEFT JOIN current_rates ON rate_currency = order_original_currency AND order_created_at::DATE >= rate_date
WHERE order_original_currency IN ('EUR', 'GBP', 'MXN')
  AND order_id IS NOT NULL AND order_created_at IS NOT NULL AND order_original_amt IS NOT NULL

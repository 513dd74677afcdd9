WITH amounts AS (
    SELECT event_id, order_id, CASE WHEN channel = 'card' THEN t_created_at ELSE created_at END AS order_created_at,
           CASE WHEN abs(amount) < 100000000 THEN (amount * 0.01)::DECIMAL(18,10) END AS order_original_amt,
           currency AS order_original_currency
    FROM gateway_fields
)
SELECT a.*,
       CASE WHEN order_original_currency = 'USD' THEN round(order_original_amt, 2)::DOUBLE
            ELSE (order_original_amt / coalesce(d.rate, l.rate))::VARCHAR::DECIMAL(18,2)::DOUBLE
       END AS order_converted_amt,
       'USD' AS order_converted_currency
FROM amounts a
LEFT JOIN current_rates d ON d.rate_currency = order_original_currency AND d.rate_date = order_created_at
LEFT JOIN current_rates l ON l.rate_currency = order_original_currency AND l.is_latest

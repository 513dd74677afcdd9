-- The event or line that counts for each order and status of the three web channels, converted and looked up.
WITH picked AS (
    SELECT 'card' AS channel, *, 'card' AS method FROM card_order_states
    UNION ALL BY NAME
    (SELECT channel, order_id, status AS order_status,
            CASE WHEN status = 'refunded' THEN updated_at ELSE created_at END AS order_created_at,
            alpha2 AS order_country, amount, currency, subscription_id, product, user_id, 'paypal' AS method
     FROM gateway_fields
     LEFT JOIN countries ON alpha3 = lower(billing_country)
     WHERE channel = 'apm' AND status IN ('approved', 'refunded')
     QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY order_created_at, event_id) = 1)
    UNION ALL BY NAME
    (SELECT 'subscription' AS channel, order_id,
            CASE WHEN raw_status IN ('refunded', 'void_ok') THEN 'refunded' ELSE 'approved' END AS order_status,
            order_created_at, amount, currency, subscription_id, product_name AS product,
            customer_account_id AS user_id, order_payment_method AS method
     FROM subscription_order_lines
     WHERE raw_status IN ('auth_ok', 'settle_ok', 'partial_settled', 'approved', 'refunded', 'void_ok')
     QUALIFY row_number() OVER (
         PARTITION BY order_id, order_status ORDER BY order_created_at DESC, event_id, invoice_id, order_key) = 1)
)
SELECT channel, order_id, order_status, order_created_at, order_country,
       CASE WHEN abs(amount) < 100000000 THEN (amount * 0.01)::DECIMAL(18,10) END AS order_original_amt,
       CASE WHEN currency = 'USD' THEN round(order_original_amt, 2)::DOUBLE
            ELSE (order_original_amt / coalesce(d.rate, l.rate))::VARCHAR::DECIMAL(18,2)::DOUBLE
       END AS order_converted_amt,
       'USD' AS order_converted_currency, currency AS order_original_currency, method AS order_payment_method,
       project AS order_platform, product AS product_name, meaning AS product_type,
       CASE WHEN channel <> 'subscription' THEN coalesce(member, user_id)
            WHEN web_id IS NOT NULL THEN member ELSE user_id END AS user_id,
       subscription_id, NULL::INT AS product_renewal_number
FROM picked
LEFT JOIN current_rates d ON d.rate_currency = currency AND d.rate_date = order_created_at
LEFT JOIN current_rates l ON l.rate_currency = currency AND l.is_latest
LEFT JOIN meanings ON kind = 'product_type' AND term = product
LEFT JOIN members ON web_id = picked.user_id

WITH latest AS (
    SELECT *, try_cast(regexp_extract(renewal_number, '^-?\d+$') AS INT) AS renewal,
           CASE WHEN trial = 1 OR renewal = 0 THEN 0
                ELSE try_cast(regexp_extract(usd_gross, '^-?\d+(\.\d+)?$') AS DECIMAL(18,10)) END AS gross,
           coalesce(epoch_ms(try_cast(regexp_extract(purchase_date, '^\d{1,13}$') AS BIGINT) // 1000 * 1000),
                    try_cast(regexp_extract(purchase_date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP)) AS bought
    FROM store_events
    WHERE transaction_type IN ('income', 'outcome') AND coalesce(platform, source) IN ('ios', 'android')
      AND product_id IS NOT NULL AND product_id NOT IN (SELECT term FROM ref_mappings WHERE kind = 'excluded_product')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY try_cast(regexp_extract(event_time, '^\d{1,13}$') AS BIGINT) DESC, transaction_type DESC, event_id) = 1
)
SELECT transaction_id AS order_id, order_status, bought + to_seconds(delay) AS order_created_at,
       country AS order_country, round(gross, 2)::DOUBLE AS order_converted_amt, 'USD' AS order_converted_currency,
       gross::DECIMAL(18,10) AS order_original_amt, 'USD' AS order_original_currency,
       'store_payment' AS order_payment_method, coalesce(platform, source) AS order_platform,
       product_id AS product_name, meaning AS product_type,
       CASE WHEN web_id IS NOT NULL THEN member ELSE user_id END AS user_id,
       NULL::VARCHAR AS subscription_id, renewal AS product_renewal_number
FROM latest
JOIN (VALUES ('approved', 0), ('refunded', 1)) s(order_status, delay) ON delay = 0 OR transaction_type = 'outcome'
LEFT JOIN meanings ON kind = 'product_type' AND term = product_id
LEFT JOIN members ON web_id = latest.user_id

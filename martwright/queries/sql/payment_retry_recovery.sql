WITH tried AS (
    SELECT subscription_id, invoice_id, min(order_created_at) AS tried_at,
           coalesce(bool_or(raw_status IN ('auth_ok', 'settle_ok', 'partial_settled', 'approved', 'refunded',
                                           'void_ok')), false) AS is_paid,
           row_number() OVER (PARTITION BY subscription_id, invoice_id ORDER BY tried_at, order_key)::INT AS number
    FROM subscription_order_lines
    WHERE subscription_id IS NOT NULL
    GROUP BY subscription_id, invoice_id, order_key
    HAVING tried_at IS NOT NULL
)
SELECT subscription_id, invoice_id, min(tried_at) AS failed_at, max(number) AS attempts,
       min(number) FILTER (is_paid) AS recovered_attempt, min(tried_at) FILTER (is_paid) AS recovered_at,
       date_diff('second', failed_at, recovered_at) AS seconds_to_recover
FROM tried
GROUP BY subscription_id, invoice_id
HAVING NOT bool_or(is_paid AND number = 1)

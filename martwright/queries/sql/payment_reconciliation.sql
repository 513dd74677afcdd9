WITH webhooks AS (
    SELECT order_id, max(order_status) AS webhook_status,
           first(order_original_amt ORDER BY channel DESC) FILTER (order_status = 'approved') AS webhook_amt
    FROM gateway_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), reported AS (
    SELECT nullif(doc ->> '$.order_id', '') AS order_id, nullif(doc ->> '$.status', '') AS status,
           try_cast(regexp_extract(doc ->> '$.amount', '^-?\d+$') AS BIGINT) AS amount,
           CASE WHEN abs(amount) < 100000000 THEN (amount * 0.01)::DECIMAL(18,10) END AS report_amt,
           CASE WHEN status IN ('auth_ok', 'settle_ok', 'partial_settled', 'approved') THEN 'approved'
                WHEN status IN ('refunded', 'void_ok') THEN 'refunded' ELSE 'unpaid' END AS report_status
    FROM report_documents
    WHERE report_type IN ('card', 'apm') AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reported_at DESC, pulled_at DESC, status, report_amt) = 1
)
SELECT order_id, webhook_status, webhook_amt, report_status, report_amt,
       CASE WHEN report_status IS NULL THEN 'missing_in_reports'
            WHEN webhook_status IS NULL THEN 'missing_in_webhooks'
            WHEN webhook_status <> report_status THEN 'status_differs'
            WHEN webhook_amt IS DISTINCT FROM report_amt THEN 'amount_differs'
            ELSE 'match' END AS outcome
FROM webhooks
FULL JOIN reported USING (order_id)
WHERE webhook_status IS NOT NULL OR report_status <> 'unpaid'

WITH payments AS (
    SELECT report_type, merchant, pulled_at, date_trunc('day', reported_at) AS slice_start, doc ->> '$.amount' AS amount
    FROM report_documents
    WHERE report_type IN ('card', 'apm') AND doc IS NOT NULL
    UNION ALL
    SELECT report_type, merchant, pulled_at, time_bucket(INTERVAL 30 MINUTE, reported_at), order_doc ->> '$.amount'
    FROM reported_subscription_orders
    WHERE is_complete
), records AS (
    SELECT 'feed' AS report_type, account_id AS owner_id, campaign_id, date_stop::TIMESTAMP AS slice_start,
           NULL::DATE AS pull_day, pulled_at, spend AS amount
    FROM feed_report_landing
    UNION ALL
    SELECT report_type, merchant, NULL, slice_start, pulled_at::DATE, pulled_at, amount FROM payments
)
SELECT report_type, owner_id, campaign_id, slice_start, pulled_at, count(*) AS records,
       coalesce(sum(try_cast(regexp_extract(amount, '^-?\d+(\.\d+)?$') AS DECIMAL(28,10))), 0) AS amount
FROM records
GROUP BY report_type, owner_id, campaign_id, slice_start, pull_day, pulled_at
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY report_type, owner_id, campaign_id, slice_start, pull_day)

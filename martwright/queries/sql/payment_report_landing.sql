WITH counted AS (
    SELECT report_type, merchant, reported_at, 1 AS payloads, (doc IS NULL)::INT AS broken,
           (doc IS NOT NULL AND report_type <> 'subscription')::INT AS records, 0 AS skipped
    FROM report_documents
    WHERE report_type IN ('card', 'apm', 'subscription')
    UNION ALL
    SELECT report_type, merchant, reported_at, 0, 0, is_complete::INT, (NOT is_complete)::INT
    FROM reported_subscription_orders
)
SELECT report_type, merchant,
       time_bucket(to_minutes(CASE WHEN report_type = 'subscription' THEN 30 ELSE 1440 END), reported_at)
           AS slice_start,
       sum(payloads)::BIGINT AS payloads, sum(broken)::BIGINT AS broken_payloads,
       sum(records)::BIGINT AS records, sum(skipped)::BIGINT AS skipped_orders
FROM counted
GROUP BY ALL

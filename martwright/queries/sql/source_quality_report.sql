WITH judged AS (
    SELECT 'feed_ad_reports' AS source_table, pulled_at AS arrived, to_json(t) AS content, report_day IS NULL AS is_bad
    FROM dated_feed_reports t
    UNION ALL
    SELECT 'video_ad_reports', pulled_at, to_json(t), NOT is_valid FROM typed_video_reports t
    UNION ALL
    SELECT 'touch_events', event_created_at, to_json(t), event_id IS NULL OR event_data IS NULL OR visited_at IS NULL
    FROM timed_touch_events t
    UNION ALL
    SELECT 'gateway_events', event_created_at, to_json(t),
           json_type(try_cast(order_json AS JSON)) IS DISTINCT FROM 'OBJECT'
    FROM gateway_events t
    UNION ALL
    SELECT 'subscription_events', event_created_at, to_json(t),
           json_type(try_cast(invoices_json AS JSON)) IS DISTINCT FROM 'OBJECT'
    FROM subscription_events t
    UNION ALL
    SELECT 'payment_reports', pulled_at, to_json(t), json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT'
    FROM payment_reports t
)
SELECT source_table, arrived::DATE AS arrival_date, count(*) AS total_rows,
       count(*) - count(DISTINCT content) AS repeated_rows, count(*) FILTER (is_bad) AS bad_rows
FROM judged
GROUP BY ALL

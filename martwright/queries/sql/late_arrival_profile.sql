WITH deliveries AS (
    SELECT 'touch_events' AS source_table, event_id, event_time, event_created_at FROM touch_events
    UNION ALL
    SELECT 'subscription_events', event_id, event_time, event_created_at FROM subscription_events
    UNION ALL
    SELECT 'store_events', event_id, event_time,
           epoch_ms(try_cast(regexp_extract(event_created_at, '^\d{1,13}$') AS BIGINT))
    FROM store_events
), delays AS (
    SELECT source_table, event_id,
           min(event_created_at::DATE - epoch_ms(try_cast(regexp_extract(event_time, '^\d{1,13}$') AS BIGINT))::DATE)
               ::INT AS delay_days
    FROM deliveries
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT source_table, delay_days, count(*) AS event_count,
       sum(count(*)) OVER (PARTITION BY source_table ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY source_table) AS covered_share
FROM delays
WHERE delay_days IS NOT NULL
GROUP BY source_table, delay_days

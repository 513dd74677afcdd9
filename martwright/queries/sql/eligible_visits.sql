-- Each approved order with every visit eligible for it, numbered in order; one row of nulls if there is none.
SELECT channel, order_id, o.user_id, order_created_at, coalesce(order_converted_amt, 0)::DECIMAL(18,2) AS usd_amt,
       event_id, event_time AS touch_time, coalesce(v.media_source, 'unattributed') AS media_source, campaign_id, ad_id,
       row_number() OVER (of_order ORDER BY event_time, event_name, app_name) AS place, count(*) OVER of_order AS n
FROM marketing_orders o
LEFT JOIN fact_user_log v
  ON v.user_id = o.user_id AND event_time BETWEEN order_created_at - INTERVAL 720 HOUR AND order_created_at
WHERE order_status = 'approved' AND order_id IS NOT NULL AND order_created_at IS NOT NULL
WINDOW of_order AS (PARTITION BY channel, order_id)

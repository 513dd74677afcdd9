SELECT event_data.campaign_id AS campaign_id, date_trunc('week', visited_at)::DATE AS visit_week,
       count(*) AS deliveries, count(DISTINCT event_data.user_id) AS visitors
FROM timed_touch_events
WHERE visited_at IS NOT NULL AND event_data.campaign_id <> '' AND event_data.user_id <> ''
GROUP BY campaign_id, ROLLUP (visit_week)

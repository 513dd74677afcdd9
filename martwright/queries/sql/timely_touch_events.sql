-- The visit events with an id that arrived within 72 hours of their time.
SELECT *
FROM timed_touch_events
WHERE event_id IS NOT NULL AND event_created_at BETWEEN visited_at AND visited_at + INTERVAL 72 HOUR

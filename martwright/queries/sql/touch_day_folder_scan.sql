SELECT event_created_at::DATE AS arrival_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
       min(visited_at) AS first_event_time, max(visited_at) AS last_event_time,
       count(*) FILTER (visited_at < event_created_at::DATE) AS earlier_day_rows
FROM timed_touch_events
WHERE arrival_date BETWEEN '2025-04-27' AND '2025-04-30'
GROUP BY arrival_date

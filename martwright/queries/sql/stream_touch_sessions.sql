WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(visited_at) OVER (PARTITION BY web_id ORDER BY visited_at), visited_at)
                       > 1800, true) AS opens
    FROM (SELECT DISTINCT event_data.user_id AS web_id, event_id, visited_at FROM timely_touch_events)
    WHERE web_id <> ''
)
SELECT web_id, min(visited_at) AS session_start, max(visited_at) AS session_end, count(*) AS touches
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY web_id ORDER BY visited_at) AS session_number FROM marked)
GROUP BY web_id, session_number

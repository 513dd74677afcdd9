WITH first_day AS (
    SELECT DISTINCT *
    FROM touch_events
    WHERE event_id IS NOT NULL
    QUALIFY event_created_at::DATE = min(event_created_at::DATE) OVER (PARTITION BY event_id)
), flat AS (
    SELECT * REPLACE (left(user_agent, 512) AS user_agent)
    FROM (SELECT event_id, event_time, event_created_at, event_data.* FROM first_day)
)
SELECT event_id, event_time, event_created_at, nullif(COLUMNS(* EXCLUDE (event_id, event_time, event_created_at)), '')
FROM flat

WITH marked AS (
    SELECT *, row_number() OVER in_order AS place,
           coalesce(date_diff('second', lag(event_time) OVER in_order, event_time) > 1800, true) AS opens
    FROM fact_user_log
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_name, app_name)
)
SELECT user_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS touches,
       first(media_source ORDER BY place) AS entry_source, first(campaign_id ORDER BY place) AS entry_campaign_id,
       count(DISTINCT media_source)::INT AS distinct_sources
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY place)::INT AS session_number FROM marked)
GROUP BY ALL

WITH flat AS (
    SELECT event_id, event_created_at, visited_at AS event_time, nullif(event_data.app_name, '') AS app_name,
           nullif(event_data.user_id, '') AS user_id, nullif(event_data.action, '') AS action,
           nullif(event_data.media_source, '') AS media_source, nullif(event_data.campaign_id, '') AS campaign_id,
           nullif(event_data.ad_id, '') AS ad_id, nullif(event_data.placement, '') AS placement,
           nullif(left(event_data.user_agent, 512), '') AS user_agent
    FROM timed_touch_events
    WHERE event_id IS NOT NULL
)
SELECT *
FROM flat
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_created_at, event_time, app_name, user_id, action, media_source, campaign_id, ad_id, placement,
             user_agent) = 1

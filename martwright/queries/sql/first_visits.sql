-- Each user's first classified touch.
SELECT user_id, event_time AS acquired_at, media_source, campaign_id, funnel, locale, platform
FROM classified_touches
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY event_time, event_id, media_source, campaign_id, funnel, locale, platform) = 1

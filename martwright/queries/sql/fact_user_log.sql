SELECT NULL::BIGINT AS non_paid_source_sk, event_id, user_id, event_time, app_name, event_name, placement, platform,
       user_agent, ad_id, campaign_id, media_source
FROM classified_touches
QUALIFY row_number() OVER (
    PARTITION BY event_time, app_name, event_name, user_id
    ORDER BY event_created_at, event_id, placement, platform, user_agent, ad_id, campaign_id, media_source) = 1

WITH latest AS (
    SELECT *
    FROM (SELECT * REPLACE (CASE WHEN ad_id IS NOT NULL THEN adset_id END AS adset_id,
                            CASE WHEN ad_id IS NOT NULL THEN adset_name END AS adset_name)
          FROM cleaned_cost_log)
    WHERE ad_id IS NOT NULL OR campaign_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, campaign_id
        ORDER BY log_day DESC, ad_name, adset_id, adset_name, campaign_name, advertiser_id, advertiser_name,
                 media_source) = 1
)
SELECT ad_id, ad_short_name, ad_name,
       CASE WHEN regexp_matches(lower(ad_name), '\.mp4|\.mov|video') THEN 'Video' ELSE 'Static' END AS ad_media_type,
       adset_id, adset_name, campaign_id, campaign_name, advertiser_id, advertiser_name,
       coalesce(locale, 'en') AS locale, funnel,
       CASE WHEN f.term IS NOT NULL THEN f.meaning WHEN a.term IS NOT NULL THEN a.meaning ELSE 'web_app' END
           AS funnel_target_unit,
       media_source, app_name, platform, manager, budget_optimisation, campaign_goal, log_day AS event_time
FROM latest
LEFT JOIN campaign_name_attributes USING (campaign_name)
LEFT JOIN meanings f ON f.kind = 'funnel_unit' AND f.term = funnel
LEFT JOIN meanings a ON a.kind = 'advertiser_unit' AND a.term = advertiser_name

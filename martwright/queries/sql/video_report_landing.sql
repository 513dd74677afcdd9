SELECT typed.day::DATE AS ad_spend_time, advertiser_id, advertiser_name, metrics.campaign_id, metrics.campaign_name,
       metrics.adgroup_id AS adset_id, metrics.adgroup_name AS adset_name, dimensions.ad_id, metrics.ad_name,
       typed.spend, typed.counts[1] AS impressions, typed.counts[2] AS clicks, dimensions.country_code,
       typed.counts[3] AS video_watched_25, typed.counts[4] AS video_watched_50,
       typed.counts[5] AS video_watched_75, typed.counts[6] AS video_watched_100,
       typed.cut[1] AS video_watched_2s, typed.cut[2] AS average_video_play,
       CASE WHEN advertiser_id IN (SELECT term FROM ref_mappings WHERE kind = 'video_special')
            THEN 'TikTok_ads' ELSE 'TikTok' END AS media_source,
       pulled_at
FROM typed_video_reports
WHERE is_valid

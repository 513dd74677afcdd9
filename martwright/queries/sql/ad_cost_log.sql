SELECT date_stop::VARCHAR AS event_time, country AS country_code, media_source, account_id AS advertiser_id,
       account_name AS advertiser_name, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name,
       NULL::VARCHAR AS ad_short_name, impressions, clicks, spend, account_currency AS currency,
       video_p25_watched_actions AS video_watched_25, video_p50_watched_actions AS video_watched_50,
       video_p75_watched_actions AS video_watched_75, video_p100_watched_actions AS video_watched_100,
       NULL::VARCHAR AS video_watched_2s, NULL::VARCHAR AS avg_play_time,
       NULL::VARCHAR AS app_name, NULL::VARCHAR AS platform
FROM bronze_feed_ad_spend
UNION ALL
SELECT ad_spend_time::VARCHAR, country_code, media_source, advertiser_id, advertiser_name, campaign_id,
       campaign_name, adset_id, adset_name, ad_id, ad_name, NULL, impressions::VARCHAR, clicks::VARCHAR,
       regexp_replace(spend::VARCHAR::DECIMAL(38,16)::VARCHAR, '\.?0*$', ''), currency,
       video_watched_25::VARCHAR, video_watched_50::VARCHAR, video_watched_75::VARCHAR, video_watched_100::VARCHAR,
       video_watched_2s::VARCHAR, average_video_play::VARCHAR, NULL, NULL
FROM bronze_video_ad_spend

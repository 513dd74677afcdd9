SELECT date_stop, account_id, account_name, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name,
       spend, account_currency, impressions, clicks, country,
       r.video_p25_watched_actions[1].value AS video_p25_watched_actions,
       r.video_p50_watched_actions[1].value AS video_p50_watched_actions,
       r.video_p75_watched_actions[1].value AS video_p75_watched_actions,
       r.video_p100_watched_actions[1].value AS video_p100_watched_actions,
       CASE WHEN m.term IS NOT NULL THEN m.meaning
            WHEN account_name ILIKE '%landing%' THEN 'Social_facebook'
            ELSE 'Facebook_ads' END AS media_source,
       pulled_at
FROM dated_feed_reports r
LEFT JOIN meanings m ON m.kind = 'feed_account' AND m.term = account_id
WHERE report_day IS NOT NULL

SELECT media_source, campaign_id, ad_id,
       CASE WHEN campaign_id IS NULL THEN 'no_campaign'
            WHEN campaign_id IN (SELECT campaign_id FROM unique_ads) THEN 'unknown_ad'
            ELSE 'unknown_campaign' END AS reason,
       count(*) AS touches, count(DISTINCT user_id) AS user_count,
       min(event_time) AS first_seen_at, max(event_time) AS last_seen_at
FROM fact_user_log v
WHERE (ad_id IS NOT NULL OR campaign_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM unique_ads a
                  WHERE a.ad_id IS NOT DISTINCT FROM v.ad_id AND a.campaign_id IS NOT DISTINCT FROM v.campaign_id)
GROUP BY media_source, campaign_id, ad_id

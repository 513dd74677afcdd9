-- Needs the ad dimension and the spend fact as tables dim_ad and fact_ad_spend.
SELECT date_trunc('week', ad_spend_time)::DATE AS spend_week, manager, funnel, ad_media_type, currency_iso_code,
       coalesce(sum(spend_amt), 0)::DECIMAL(28,10) AS spend_amt,
       coalesce(sum(impression_qty), 0)::BIGINT AS impressions, coalesce(sum(click_qty), 0)::BIGINT AS clicks,
       count(DISTINCT (f.ad_id, f.campaign_id)) AS ads,
       CASE WHEN sum(video_time_25_pct_qty + 0 * video_time_100_pct_qty) > 0
            THEN sum(video_time_100_pct_qty + 0 * video_time_25_pct_qty)
                 / sum(video_time_25_pct_qty + 0 * video_time_100_pct_qty) END AS video_completion
FROM fact_ad_spend f
JOIN (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY ad_id, campaign_id) AS is_first FROM dim_ad) d
  ON d.ad_id IS NOT DISTINCT FROM f.ad_id AND d.campaign_id = f.campaign_id
 AND (is_first OR valid_from <= ad_spend_time) AND ad_spend_time <= valid_to
GROUP BY ALL

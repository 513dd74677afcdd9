WITH clicked AS (
    SELECT date_trunc('week', ad_spend_time)::DATE AS spend_week, country_iso_code, ad_id, campaign_id,
           sum(click_qty)::BIGINT AS clicks, coalesce(sum(impression_qty), 0)::BIGINT AS impressions
    FROM ad_spend_enriched
    WHERE ad_id IS NOT NULL AND country_iso_code IS NOT NULL
    GROUP BY ALL
    HAVING clicks > 0
)
SELECT spend_week, country_iso_code,
       row_number() OVER (market ORDER BY clicks DESC, impressions, ad_id, campaign_id)::INT AS ad_rank,
       ad_id, campaign_id, ad_name, funnel, clicks, impressions, clicks / sum(clicks) OVER market AS click_share
FROM clicked
LEFT JOIN unique_ads USING (ad_id, campaign_id)
WINDOW market AS (PARTITION BY spend_week, country_iso_code)
QUALIFY ad_rank <= 5

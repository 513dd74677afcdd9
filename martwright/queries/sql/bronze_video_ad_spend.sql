SELECT DISTINCT * EXCLUDE (pulled_at), 'USD' AS currency
FROM video_report_landing
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY ad_id, campaign_id, ad_spend_time, country_code)

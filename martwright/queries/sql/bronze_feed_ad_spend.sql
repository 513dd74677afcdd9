SELECT DISTINCT * EXCLUDE (pulled_at) REPLACE (date_stop::TIMESTAMP AS date_stop)
FROM feed_report_landing
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY ad_id, campaign_id, date_stop, country)

SELECT ad_id, campaign_id, report_day AS spend_date, country, pulled_at,
       lag(max(amount)) OVER pulls AS previous_spend, max(amount) AS new_spend,
       (new_spend::DECIMAL(28,10) - previous_spend)::DECIMAL(28,10) AS spend_change,
       (pulled_at::DATE - report_day)::INT AS days_late
FROM dated_feed_reports
WHERE report_day IS NOT NULL AND amount IS NOT NULL
GROUP BY ad_id, campaign_id, report_day, country, pulled_at
WINDOW pulls AS (PARTITION BY ad_id, campaign_id, report_day, country ORDER BY pulled_at)
QUALIFY new_spend <> previous_spend AND (lag(pulled_at) OVER pulls)::DATE > report_day

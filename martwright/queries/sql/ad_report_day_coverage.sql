WITH dated AS (SELECT * FROM dated_feed_reports WHERE report_day IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS report_day FROM dated
)
SELECT account_id, report_day AS report_date, count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT pulled_at) AS pulls, max(pulled_at) AS last_pulled_at,
       coalesce(max(pulled_at)::DATE > report_day, false) AS is_complete
FROM (SELECT * FROM (SELECT DISTINCT account_id FROM dated), calendar)
LEFT JOIN dated USING (account_id, report_day)
GROUP BY account_id, report_day

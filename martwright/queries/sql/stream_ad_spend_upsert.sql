WITH live AS (
    SELECT *, try_cast(regexp_extract(impressions, '^-?\d+$') AS INT) AS shown,
           try_cast(regexp_extract(clicks, '^-?\d+$') AS INT) AS clicked
    FROM dated_feed_reports
    WHERE report_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, campaign_id, report_day, country
        ORDER BY pulled_at DESC, amount DESC, shown DESC, clicked DESC, account_currency DESC) = 1
)
SELECT campaign_id, report_day AS spend_date, account_currency, count(*) AS live_rows,
       coalesce(sum(amount), 0)::DECIMAL(28,10) AS spend, coalesce(sum(shown), 0)::BIGINT AS impressions,
       coalesce(sum(clicked), 0)::BIGINT AS clicks, max(pulled_at) AS last_pulled_at
FROM live
GROUP BY ALL

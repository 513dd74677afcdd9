WITH activity AS (
    SELECT campaign_id, ad_spend_time::DATE AS activity_date, impression_qty, click_qty,
           CASE WHEN currency_iso_code = 'USD' THEN round(spend_amt, 2)::DECIMAL(18,2)
                ELSE (spend_amt / coalesce(d.rate, l.rate))::VARCHAR::DECIMAL(18,2) END AS spend
    FROM ad_spend_enriched
    LEFT JOIN current_rates d ON d.rate_currency = currency_iso_code AND d.rate_date = ad_spend_time
    LEFT JOIN current_rates l ON l.rate_currency = currency_iso_code AND l.is_latest
    UNION ALL BY NAME
    SELECT campaign_id, event_time::DATE AS activity_date, 1 AS touch FROM fact_user_log
    UNION ALL BY NAME
    SELECT campaign_id, touch_time::DATE AS activity_date, usd_amt FROM last_touch_attribution
)
SELECT campaign_id, activity_date, coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend_usd,
       coalesce(sum(impression_qty), 0)::BIGINT AS impressions, coalesce(sum(click_qty), 0)::BIGINT AS clicks,
       count(touch) AS touches, count(usd_amt) AS order_count, coalesce(sum(usd_amt), 0)::DECIMAL(18,2) AS revenue_usd,
       CASE WHEN spend_usd > 0 THEN revenue_usd / spend_usd END AS roas
FROM activity
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id, activity_date

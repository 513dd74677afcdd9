-- The dollars that the media mix model has to account for.
WITH converted AS (
    SELECT media_source,
           CASE WHEN currency_iso_code = 'USD' THEN round(spend_amt, 2)::DECIMAL(18,2)
                ELSE (spend_amt / coalesce(d.rate, l.rate))::VARCHAR::DECIMAL(18,2) END AS spend
    FROM sourced_ad_spend
    LEFT JOIN current_rates d ON d.rate_currency = currency_iso_code AND d.rate_date = ad_spend_time
    LEFT JOIN current_rates l ON l.rate_currency = currency_iso_code AND l.is_latest
)
SELECT media_source, sum(spend) AS spend_usd FROM converted WHERE spend > 0 GROUP BY media_source

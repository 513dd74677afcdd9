WITH points AS (
    SELECT campaign_id, currency_iso_code, sum(spend_amt) AS spend, sum(click_qty) AS clicks
    FROM ad_spend_enriched
    WHERE spend_amt IS NOT NULL AND click_qty IS NOT NULL
    GROUP BY campaign_id, currency_iso_code, ad_spend_time
    HAVING spend > 0 AND clicks > 0
)
SELECT campaign_id, currency_iso_code, count(*)::INT AS day_count, regr_slope(ln(clicks), ln(spend)) AS elasticity,
       regr_intercept(ln(clicks), ln(spend)) AS intercept, regr_r2(ln(clicks), ln(spend)) AS r_squared
FROM points
GROUP BY campaign_id, currency_iso_code
HAVING count(*) >= 10 AND count(DISTINCT spend) > 1 AND count(DISTINCT clicks) > 1

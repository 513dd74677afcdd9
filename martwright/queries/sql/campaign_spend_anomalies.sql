WITH daily AS (
    SELECT campaign_id, currency_iso_code, ad_spend_time::DATE AS spend_date,
           sum(spend_amt)::DECIMAL(28,10) AS spend_amt
    FROM ad_spend_enriched
    WHERE spend_amt IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, count(*)::INT AS baseline_days, sum(b.spend_amt) / count(*) AS baseline_mean,
       CASE WHEN d.spend_amt * count(*) > 3 * sum(b.spend_amt) THEN 'spike'
            WHEN d.spend_amt * count(*) * 3 < sum(b.spend_amt) THEN 'drop' END AS direction
FROM daily d
JOIN daily b ON b.campaign_id = d.campaign_id AND b.currency_iso_code IS NOT DISTINCT FROM d.currency_iso_code
            AND d.spend_date - b.spend_date BETWEEN 1 AND 7
GROUP BY d.campaign_id, d.currency_iso_code, d.spend_date, d.spend_amt
HAVING baseline_days >= 4 AND sum(b.spend_amt) > 0 AND direction IS NOT NULL

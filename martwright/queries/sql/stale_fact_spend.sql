-- Needs the spend fact as a table fact_ad_spend.
SELECT ad_spend_time::DATE AS spend_date, currency_iso_code,
       coalesce(sum(spend_amt) FILTER (in_fact), 0)::DECIMAL(28,10) AS fact_spend,
       coalesce(sum(spend_amt) FILTER (NOT in_fact), 0)::DECIMAL(28,10) AS latest_spend,
       (latest_spend - fact_spend)::DECIMAL(28,10) AS missed_spend
FROM (SELECT *, true AS in_fact FROM fact_ad_spend UNION ALL BY NAME SELECT *, false AS in_fact FROM ad_spend_enriched)
GROUP BY spend_date, currency_iso_code
HAVING missed_spend <> 0

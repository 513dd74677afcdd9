WITH amounts AS (
    SELECT log_day AS spend_date, currency, campaign_id, 1 AS logged,
           try_cast(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DECIMAL(18,10)) AS amount
    FROM cleaned_cost_log
    UNION ALL BY NAME
    SELECT ad_spend_time::DATE AS spend_date, currency_iso_code AS currency, spend_amt FROM ad_spend_enriched
)
SELECT spend_date, currency, count(logged) AS log_rows, count(logged) - count(amount) AS unreadable_rows,
       coalesce(sum(amount), 0)::DECIMAL(28,10) AS logged_spend,
       coalesce(sum(amount) FILTER (campaign_id IS NULL), 0)::DECIMAL(28,10) AS no_campaign_spend,
       coalesce(sum(spend_amt), 0)::DECIMAL(28,10) AS fact_spend,
       (logged_spend - no_campaign_spend - fact_spend)::DECIMAL(28,10) AS displaced_spend
FROM amounts
GROUP BY spend_date, currency

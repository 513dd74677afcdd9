-- The dollars of the budget trials that the media mix model has to account for.
WITH readable AS (
    SELECT DISTINCT market_id, media_source, try_cast(regexp_extract(spend_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           try_cast(regexp_extract(spend_usd, '^-?\d+(\.\d+)?$') AS DECIMAL(18,10)) AS spend
    FROM market_spend
)
SELECT media_source, sum(spend) AS spend_usd FROM readable WHERE day IS NOT NULL AND spend > 0 GROUP BY media_source

-- Each day's current rate per currency, marking those of the latest day.
SELECT rate_date, unnest(['EUR', 'GBP', 'MXN']) AS rate_currency, unnest([usd_to_eur, usd_to_gbp, usd_to_mxn]) AS rate,
       rate_date = (SELECT max(rate_date) FROM exchange_rates) AS is_latest
FROM exchange_rates
WHERE is_current

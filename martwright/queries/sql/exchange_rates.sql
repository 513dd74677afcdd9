WITH usable AS (
    SELECT DISTINCT currency, rate, fetched_at,
           try_strptime(regexp_extract(exchangedate, '^\d\d\.\d\d\.\d{4}$'), '%d.%m.%Y')::DATE AS rate_date
    FROM fx_quotes
    WHERE isfinite(rate) AND rate > 0
), revisions AS (
    SELECT rate_date, usd.rate / eur.rate AS usd_to_eur, usd.rate / gbp.rate AS usd_to_gbp,
           usd.rate / mxn.rate AS usd_to_mxn, min(fetched_at) AS first_fetched_at
    FROM usable usd
    JOIN usable eur USING (rate_date, fetched_at)
    JOIN usable gbp USING (rate_date, fetched_at)
    JOIN usable mxn USING (rate_date, fetched_at)
    WHERE usd.currency = 'USD' AND eur.currency = 'EUR' AND gbp.currency = 'GBP' AND mxn.currency = 'MXN'
    GROUP BY ALL
)
SELECT *, first_fetched_at = max(first_fetched_at) OVER (PARTITION BY rate_date) AS is_current
FROM revisions

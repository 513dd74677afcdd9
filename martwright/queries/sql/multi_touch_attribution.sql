WITH weighted AS (
    SELECT *, coalesce(pow(0.5, date_diff('second', touch_time, order_created_at) / 604800), 1) AS decay,
           decay / sum(decay) OVER (PARTITION BY channel, order_id) AS decay_share,
           CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END AS position_share
    FROM eligible_visits
)
SELECT media_source, campaign_id, sum(1 / n) AS linear_orders, sum(usd_amt / n) AS linear_usd,
       sum(usd_amt * decay_share) AS time_decay_usd, sum(usd_amt * position_share) AS position_usd
FROM weighted
GROUP BY ALL

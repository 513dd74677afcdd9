-- One spend row per ad, day and country, with its media source.
WITH typed AS (
    SELECT ad_id, campaign_id, log_day::TIMESTAMP AS ad_spend_time, country_code AS country_iso_code,
           currency AS currency_iso_code, media_source,
           try_cast(regexp_extract(impressions, '^-?\d+$') AS INT) AS impression_qty,
           try_cast(regexp_extract(clicks, '^-?\d+$') AS INT) AS click_qty,
           try_cast(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DECIMAL(18,10)) AS spend_amt,
           try_cast(regexp_extract(video_watched_25, '^-?\d+$') AS INT) AS video_time_25_pct_qty,
           try_cast(regexp_extract(video_watched_50, '^-?\d+$') AS INT) AS video_time_50_pct_qty,
           try_cast(regexp_extract(video_watched_75, '^-?\d+$') AS INT) AS video_time_75_pct_qty,
           try_cast(regexp_extract(video_watched_100, '^-?\d+$') AS INT) AS video_time_100_pct_qty,
           try_cast(regexp_extract(video_watched_2s, '^-?\d+$') AS INT) AS video_time_2s_qty,
           try_cast(regexp_extract(avg_play_time, '^-?\d+(\.\d+)?$') AS DECIMAL(18,10)) AS video_time_avg_qty
    FROM cleaned_cost_log
    WHERE campaign_id IS NOT NULL
), summed AS (
    SELECT * FROM typed WHERE ad_id IS NOT NULL
    UNION ALL BY NAME
    SELECT campaign_id, media_source, ad_spend_time, country_iso_code, currency_iso_code,
           sum(impression_qty)::BIGINT AS impression_qty, sum(click_qty)::BIGINT AS click_qty,
           sum(spend_amt)::DECIMAL(28,10) AS spend_amt
    FROM typed
    WHERE ad_id IS NULL
    GROUP BY ALL
)
SELECT *
FROM summed
QUALIFY row_number() OVER (
    PARTITION BY ad_id, campaign_id, ad_spend_time, country_iso_code
    ORDER BY spend_amt DESC, media_source, currency_iso_code, impression_qty, click_qty, video_time_25_pct_qty,
             video_time_50_pct_qty, video_time_75_pct_qty, video_time_100_pct_qty, video_time_2s_qty,
             video_time_avg_qty) = 1

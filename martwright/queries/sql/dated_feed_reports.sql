-- Feed reports with their day and spend, null where unreadable.
SELECT *,
       try_cast(regexp_extract(date_stop, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_day,
       try_cast(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DECIMAL(18,10)) AS amount
FROM feed_ad_reports

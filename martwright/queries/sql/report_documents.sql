-- Payment reports with their payload parsed, null if it is no object, and its time of update.
SELECT merchant, report_type, pulled_at,
       CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc,
       try_cast(regexp_extract(doc ->> '$.updated_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS reported_at
FROM payment_reports

WITH used AS (
    SELECT nullif(subscription ->> '$.id', '') AS id, nullif(subscription ->> '$.status', '') AS status,
           nullif(product ->> '$.name', '') AS product_name, epoch_ms(millis)::DATE AS event_day, millis, event_id
    FROM subscription_documents
    WHERE millis IS NOT NULL AND id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS status_date FROM used
), states AS (
    SELECT id, status_date, product_name, status
    FROM used
    JOIN calendar ON event_day <= status_date
    QUALIFY row_number() OVER (PARTITION BY id, status_date ORDER BY millis DESC, event_id) = 1
)
SELECT status_date, product_name, status, count(*) AS subscriptions,
       count(*) FILTER (day_before IS DISTINCT FROM [status]) AS entered
FROM (SELECT *, lag([status]) OVER (PARTITION BY id ORDER BY status_date) AS day_before FROM states)
GROUP BY ALL

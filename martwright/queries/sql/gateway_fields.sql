-- Each gateway event once, with the fields of its documents.
WITH documents AS (
    SELECT DISTINCT event_id, event_created_at, channel,
           try_cast(order_json AS JSON) AS o, try_cast(transaction_json AS JSON) AS t,
           try_cast(metadata_json AS JSON) AS m, try_cast(transactions_json AS JSON) AS history
    FROM gateway_events
)
SELECT event_id, event_created_at, channel,
       nullif(o ->> '$.order_id', '') AS order_id, nullif(o ->> '$.status', '') AS status,
       try_cast(regexp_extract(o ->> '$.amount', '^-?\d+$') AS BIGINT) AS amount,
       nullif(o ->> '$.currency', '') AS currency, nullif(o ->> '$.subscription_id', '') AS subscription_id,
       o ->> '$.provider_data.billing_address.country' AS billing_country,
       try_cast(regexp_extract(o ->> '$.created_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS created_at,
       try_cast(regexp_extract(o ->> '$.updated_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS updated_at,
       try_cast(regexp_extract(t ->> '$.created_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS t_created_at,
       try_cast(regexp_extract(t ->> '$.updated_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS t_updated_at,
       t ->> '$.operation' AS t_operation, t ->> '$.status' AS t_status,
       nullif(m ->> '$.product', '') AS product, nullif(m ->> '$.user_id', '') AS user_id,
       nullif(m ->> '$.project', '') AS project,
       CASE WHEN json_type(history) = 'OBJECT' THEN history END AS history
FROM documents

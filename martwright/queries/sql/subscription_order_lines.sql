SELECT event_id, i.key AS invoice_id, o.key AS order_key,
       nullif(o.value ->> '$.id', '') AS order_id, nullif(o.value ->> '$.status', '') AS raw_status,
       try_cast(regexp_extract(o.value ->> '$.created_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP)
           AS order_created_at,
       try_cast(regexp_extract(o.value ->> '$.amount', '^-?\d+$') AS BIGINT) AS amount,
       try_cast(regexp_extract(o.value ->> '$.retry_attempt', '^-?\d+$') AS INT) AS retry_attempt,
       nullif(subscription ->> '$.id', '') AS subscription_id,
       nullif(subscription ->> '$.payment_type', '') AS order_payment_method,
       nullif(product ->> '$.name', '') AS product_name, nullif(product ->> '$.currency', '') AS currency,
       nullif(customer ->> '$.customer_account_id', '') AS customer_account_id
FROM subscription_documents, json_each(invoices) i, json_each(i.value -> '$.orders') o
WHERE json_type(invoices) = 'OBJECT' AND json_type(i.value -> '$.orders') = 'OBJECT'

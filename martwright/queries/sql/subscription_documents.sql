-- Each subscription event once, with its documents parsed.
SELECT DISTINCT event_id, try_cast(regexp_extract(event_time, '^\d{1,13}$') AS BIGINT) AS millis,
       try_cast(subscription_json AS JSON) AS subscription, try_cast(product_json AS JSON) AS product,
       try_cast(customer_json AS JSON) AS customer, try_cast(invoices_json AS JSON) AS invoices
FROM subscription_events

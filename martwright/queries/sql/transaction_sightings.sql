-- Every entry of every card event's transaction history.
SELECT event_id, event_created_at, order_id, e.key AS transaction_id,
       nullif(e.value ->> '$.operation', '') AS operation, nullif(e.value ->> '$.status', '') AS status,
       try_cast(regexp_extract(e.value ->> '$.amount', '^-?\d+$') AS BIGINT) AS amount,
       nullif(e.value ->> '$.card.country', '') AS card_country
FROM gateway_fields, json_each(history) e
WHERE channel = 'card'

SELECT order_id, transaction_id, operation, status, amount, card_country, alpha2 AS country_code,
       count(*) OVER shown AS sightings, min(event_created_at) OVER shown AS first_seen_at
FROM transaction_sightings
LEFT JOIN countries ON alpha3 = lower(card_country)
WHERE order_id IS NOT NULL
WINDOW shown AS (PARTITION BY order_id, transaction_id)
QUALIFY row_number() OVER (shown ORDER BY event_created_at DESC, event_id) = 1

SELECT order_id,
       CASE WHEN status = 'auth_ok' THEN 'approved' ELSE 'refunded' END AS order_status, event_id,
       CASE WHEN status = 'auth_ok' THEN t_created_at ELSE t_updated_at END AS order_created_at,
       (SELECT min(alpha2) FROM transaction_sightings s JOIN countries ON alpha3 = lower(card_country)
        WHERE s.event_id = g.event_id) AS order_country,
       amount, currency, subscription_id, product, user_id, project
FROM gateway_fields g
WHERE channel = 'card'
  AND (status = 'auth_ok'
       OR status IN ('void_ok', 'refunded') AND t_operation IN ('void', 'refund') AND t_status = 'success')
QUALIFY row_number() OVER (PARTITION BY order_id, order_status ORDER BY t_created_at, t_updated_at, event_id) = 1

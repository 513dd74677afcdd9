SELECT a.event_id AS approval_event_id, r.event_id AS refund_event_id, order_id, a.event_created_at AS approved_at,
       r.event_created_at AS refunded_at, date_diff('second', approved_at, refunded_at) AS seconds_between,
       r.amount AS refund_amount, r.currency
FROM gateway_fields a
JOIN gateway_fields r USING (order_id)
WHERE a.status IN ('auth_ok', 'approved') AND r.status IN ('refunded', 'void_ok') AND abs(seconds_between) <= 604800

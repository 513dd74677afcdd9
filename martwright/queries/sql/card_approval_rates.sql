SELECT date_trunc('week', first_seen_at)::DATE AS attempt_week, country_code, count(*) AS attempts,
       count(*) FILTER (status = 'success') AS approvals, approvals / attempts AS approval_rate
FROM card_transactions
WHERE operation = 'auth'
GROUP BY attempt_week, country_code

-- The users whom the propensity model scores, and whether they bought within a week.
SELECT user_id, acquired_at, coalesce(first_purchase_at <= acquired_at + INTERVAL 168 HOUR, false) AS bought
FROM user_acquisition
WHERE acquired_at >= '2025-04-01'

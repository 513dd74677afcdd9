SELECT media_source, placement, min(event_time) AS first_seen_at, max(event_time) AS last_seen_at, count(*) AS touches
FROM fact_user_log
WHERE media_source NOT IN (SELECT term FROM meanings WHERE kind = 'paid_source' AND meaning = 'true')
GROUP BY ALL

WITH active AS (
    SELECT media_source, event_time::DATE AS active_on, user_id FROM classified_touches WHERE user_id IS NOT NULL
)
SELECT media_source, activity_date, touches,
       count(DISTINCT user_id) FILTER (active_on = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT media_source, active_on AS activity_date, count(*) AS touches FROM active GROUP BY ALL)
JOIN active USING (media_source)
WHERE active_on BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL

-- Each user's sources in order up to their first purchase, without immediate repeats.
SELECT user_id, converted, list(media_source ORDER BY event_time, event_name, app_name) AS journey
FROM (SELECT v.*, first_purchase_at IS NOT NULL AS converted
      FROM user_acquisition
      JOIN fact_user_log v USING (user_id)
      WHERE first_purchase_at IS NULL OR event_time <= first_purchase_at
      QUALIFY v.media_source IS DISTINCT FROM
              lag(v.media_source) OVER (PARTITION BY user_id ORDER BY event_time, event_name, app_name))
GROUP BY ALL

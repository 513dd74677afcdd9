SELECT date_trunc('hour', visited_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       coalesce(nullif(event_data.media_source, ''), 'organic') AS media_source,
       count(DISTINCT (event_id, visited_at)) AS touches
FROM timely_touch_events
GROUP BY window_start, media_source

-- Visit events with their time in whole seconds, null if unreadable.
SELECT *, epoch_ms(try_cast(regexp_extract(event_time, '^\d{1,13}$') AS BIGINT) // 1000 * 1000) AS visited_at
FROM touch_events

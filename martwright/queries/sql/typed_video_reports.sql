-- Video reports with their typed fields in one struct, and whether all of those are readable.
WITH parsed AS (
    SELECT *, {
        'day': try_cast(regexp_extract(dimensions.stat_time_day, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP),
        'spend': try_cast(regexp_extract(metrics.spend, '^-?\d+(\.\d+)?$') AS DOUBLE),
        'counts': [try_cast(regexp_extract(n, '^-?\d+$') AS INT) FOR n IN [
            metrics.impressions, metrics.clicks, metrics.video_views_p25, metrics.video_views_p50,
            metrics.video_views_p75, metrics.video_views_p100]],
        'cut': [try_cast(regexp_extract(n, '^(-?\d+)(\.\d+)?$', 1) AS INT) FOR n IN [
            metrics.video_watched_2s, metrics.average_video_play]]
    } AS typed
    FROM video_ad_reports
)
SELECT *,
       coalesce(typed.day IS NOT NULL AND isfinite(typed.spend) AND list_count(typed.counts || typed.cut) = 8, false)
           AS is_valid
FROM parsed

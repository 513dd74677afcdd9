WITH periods AS (
    SELECT merchant, report_type, min(pulled_at)::DATE::TIMESTAMP AS opens,
           max(pulled_at) + INTERVAL 1 MINUTE AS closes,
           to_minutes(CASE WHEN report_type = 'subscription' THEN 30 ELSE 1440 END) AS step
    FROM payment_reports
    GROUP BY merchant, report_type
), slices AS (
    SELECT merchant, report_type, slice_start, least(slice_start + step, closes) AS slice_end
    FROM periods, unnest(range(opens, closes, step)) s(slice_start)
)
SELECT s.*, count(pulled_at) AS row_count
FROM slices s
LEFT JOIN payment_reports r
  ON r.merchant = s.merchant AND r.report_type = s.report_type AND pulled_at >= slice_start AND pulled_at < slice_end
GROUP BY ALL

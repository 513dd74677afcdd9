SELECT * EXCLUDE (extracted_at)
FROM user_texts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1 AND updated_at >= '2025-04-15'

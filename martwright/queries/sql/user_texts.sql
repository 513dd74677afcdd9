-- User extracts with every source column as bounded text.
SELECT nullif(left(COLUMNS(* EXCLUDE (extracted_at))::VARCHAR, 512), ''), extracted_at
FROM user_extracts

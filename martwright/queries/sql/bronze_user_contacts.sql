SELECT * EXCLUDE (extracted_at) REPLACE (updated_at::TIMESTAMP AS updated_at), min(extracted_at) AS first_extracted_at
FROM (SELECT nullif(left(COLUMNS(* EXCLUDE (extracted_at))::VARCHAR, 512), ''), extracted_at FROM contact_extracts)
WHERE kind IN ('phone', 'email')
GROUP BY ALL

SELECT * EXCLUDE (extracted_at) REPLACE (updated_at::TIMESTAMP AS updated_at), min(extracted_at) AS first_extracted_at
FROM user_texts
GROUP BY ALL

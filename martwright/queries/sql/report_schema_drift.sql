WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY report_type) AS of_type FROM report_documents WHERE doc IS NOT NULL
)
SELECT report_type, f.key AS field_name,
       CASE WHEN f.type = 'VARCHAR' THEN 'string' WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.type) END AS json_type,
       count(*) AS payloads, count(*) / max(of_type) AS share,
       min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM used, json_each(doc) f
GROUP BY ALL

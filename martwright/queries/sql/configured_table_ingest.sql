WITH extracted AS (
    SELECT 'user_id_map' AS table_name, [id, member_id::VARCHAR] AS texts, NULL::TIMESTAMP AS changed_at
    FROM user_id_map
    UNION ALL
    SELECT 'ref_mappings', [entry_id::VARCHAR, kind, term, meaning], NULL FROM ref_mappings
    UNION ALL
    SELECT 'events', [event_id::VARCHAR, user_id::VARCHAR, event_type, props], date_trunc('second', ts)
    FROM events
    WHERE ts >= '2024-01-01'
)
SELECT DISTINCT table_name, nullif(left(texts[1], 512), '') AS value_1, nullif(left(texts[2], 512), '') AS value_2,
       nullif(left(texts[3], 512), '') AS value_3, nullif(left(texts[4], 512), '') AS value_4, changed_at,
       CASE WHEN changed_at >= '2024-01-21' THEN 2 ELSE 1 END AS load_number
FROM extracted

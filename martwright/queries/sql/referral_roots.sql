WITH RECURSIVE latest AS (
    SELECT id, created_by_id, media_source
    FROM user_extracts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
), traced AS (
    SELECT id, id AS root_id, 0 AS depth, media_source AS root_media_source
    FROM latest
    WHERE created_by_id IS NULL OR created_by_id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT l.id, root_id, depth + 1, root_media_source FROM traced t JOIN latest l ON l.created_by_id = t.id
)
SELECT id AS user_id, root_id, depth, root_media_source,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_size, root_id IS NULL AS no_root
FROM latest
LEFT JOIN traced USING (id)

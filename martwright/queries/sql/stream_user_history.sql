WITH updates AS (
    SELECT *, [name, gender, init_country, relationship, utc] AS tracked
    FROM user_extracts
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY extracted_at DESC) = 1
), changes AS (
    SELECT * FROM updates QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id AS user_id, updated_at AS valid_from,
       coalesce(lead(updated_at) OVER in_time - INTERVAL 1 SECOND, TIMESTAMP '9999-01-01') AS valid_to,
       lead(updated_at) OVER in_time IS NULL AS is_active, name, gender, init_country, relationship, utc
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)

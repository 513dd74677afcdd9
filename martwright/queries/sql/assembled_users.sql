-- Each user's latest profile, phone and e-mail rows side by side.
WITH profile AS (
    SELECT *, try_cast(regexp_extract(utc, '^-?\d+$') AS BIGINT) AS seconds
    FROM bronze_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, first_extracted_at DESC) = 1
), contact AS (
    SELECT *
    FROM bronze_user_contacts
    QUALIFY row_number() OVER (
        PARTITION BY kind, user_id ORDER BY updated_at DESC, first_extracted_at DESC, id::BIGINT DESC) = 1
)
SELECT u.id::BIGINT AS user_id, u.name AS user_name, e.active_email AS email, u.gender, init_country AS country,
       try_cast(regexp_extract(birth_day, '^\d{4}-\d\d-\d\d$') AS DATE) AS birth_day, birth_place,
       relationship AS relationship_status,
       printf('UTC%s%02d:%02d', CASE WHEN seconds < 0 THEN '-' ELSE '+' END, abs(seconds) // 3600,
              abs(seconds) % 3600 // 60) AS utc_timezone,
       p.phone_number, u.updated_at AS profile_at, p.updated_at AS phone_at, e.updated_at AS email_at
FROM profile u
LEFT JOIN contact p ON p.kind = 'phone' AND p.user_id = u.id
LEFT JOIN contact e ON e.kind = 'email' AND e.user_id = u.id

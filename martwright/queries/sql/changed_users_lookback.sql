SELECT user_id, user_name, email, phone_number,
       coalesce(profile_at >= '2025-04-15', false) AS profile_changed,
       coalesce(phone_at >= '2025-04-15', false) AS phone_changed,
       coalesce(email_at >= '2025-04-15', false) AS email_changed,
       greatest(profile_at, phone_at, email_at) AS last_changed_at
FROM assembled_users
WHERE last_changed_at >= '2025-04-15'

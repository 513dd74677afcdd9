SELECT * EXCLUDE (profile_at, phone_at, email_at) FROM assembled_users

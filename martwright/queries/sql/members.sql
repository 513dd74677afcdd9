-- The member id, as text, of each mapped web id.
SELECT id AS web_id, min(member_id)::VARCHAR AS member
FROM user_id_map
GROUP BY id

-- The ids of the members who are deleted in their last extract, and the web ids that are mapped to them.
WITH deleted AS (
    SELECT id::VARCHAR AS member
    FROM user_extracts
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY id) AND deleted_at IS NOT NULL
)
SELECT member AS identifier FROM deleted
UNION
SELECT web_id FROM members JOIN deleted USING (member)

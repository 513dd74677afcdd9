WITH audiences AS (
    SELECT media_source, list(DISTINCT user_id) AS users
    FROM classified_touches
    JOIN meanings ON kind = 'paid_source' AND term = media_source AND meaning = 'true'
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.media_source AS source_a, b.media_source AS source_b, list_unique(a.users || b.users)::BIGINT AS either,
       len(a.users) + len(b.users) - either AS shared
FROM audiences a
JOIN audiences b ON a.media_source < b.media_source

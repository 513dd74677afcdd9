SELECT event_id, epoch_ms(b.event_time::BIGINT // 1000 * 1000) AS event_time, event_created_at, app_name,
       CASE WHEN web_id IS NOT NULL THEN member ELSE coalesce(member_id, b.user_id) END AS user_id,
       CASE WHEN action = 'update' THEN 'web_remarketing' ELSE 'web_marketing' END AS event_name,
       left(CASE WHEN q.term IS NOT NULL THEN q.meaning ELSE quiz END, 254) AS funnel,
       left(CASE WHEN b.locale = 'ja' THEN 'jp' ELSE b.locale END, 254) AS locale,
       left(CASE WHEN b.media_source = 'organic' AND seo_channel IS NOT NULL THEN 'SEO'
                 ELSE coalesce(b.media_source, 'organic') END, 254) AS media_source,
       placement,
       CASE WHEN regexp_matches(user_agent, 'iPhone|iPad|iOS') THEN 'ios'
            WHEN contains(user_agent, 'Android') THEN 'android' ELSE 'web' END AS platform,
       user_agent,
       CASE WHEN p.meaning = 'true' THEN b.campaign_id END AS campaign_id,
       CASE WHEN b.media_source IS NULL OR p.meaning = 'true' AND b.media_source NOT IN ('google', 'bing', 'aqgoogle')
            THEN b.ad_id END AS ad_id
FROM bronze_touch_log b
LEFT JOIN members ON web_id = b.user_id
LEFT JOIN meanings q ON q.kind = 'quiz_funnel' AND q.term = quiz
LEFT JOIN meanings p ON p.kind = 'paid_source' AND p.term = b.media_source
WHERE regexp_full_match(b.event_time, '\d{1,13}')

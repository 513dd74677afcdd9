SELECT *, count(DISTINCT (ad_id, campaign_id)) OVER (PARTITION BY ad_key_text) > 1 AS is_ambiguous
FROM (SELECT DISTINCT ad_id, campaign_id, date_stop, country,
             coalesce(ad_id, 'NULL') || coalesce(campaign_id, 'NULL') AS ad_key_text
      FROM feed_ad_reports)

-- The cost log with its day, and with placeholder words in ids, names and countries as null.
SELECT * EXCLUDE (ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, advertiser_id, advertiser_name,
                  country_code),
       event_time::DATE AS log_day,
       CASE WHEN lower(COLUMNS('^((ad|adset|campaign|advertiser)_(id|name)|country_code)$'))
                 NOT IN ('none', 'unknown', 'nan')
            THEN COLUMNS('^((ad|adset|campaign|advertiser)_(id|name)|country_code)$') END AS "\0"
FROM ad_cost_log

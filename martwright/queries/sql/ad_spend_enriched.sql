SELECT * EXCLUDE (media_source) FROM sourced_ad_spend

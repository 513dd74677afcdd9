SELECT country_iso_code, currency_iso_code, list_sort(list(spend_amt / click_qty)) AS costs
FROM ad_spend_enriched
WHERE spend_amt > 0 AND click_qty > 0
GROUP BY ALL

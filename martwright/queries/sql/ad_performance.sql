-- The points that ad segments are learned from.
SELECT ad_id, campaign_id, ln(sum(click_qty) / sum(impression_qty)) AS log_ctr,
       ln(1000 * sum(spend_amt) / sum(impression_qty)) AS log_cpm
FROM ad_spend_enriched
WHERE currency_iso_code = 'USD' AND ad_id IS NOT NULL AND spend_amt + impression_qty + click_qty IS NOT NULL
GROUP BY ad_id, campaign_id
HAVING least(sum(spend_amt), sum(impression_qty), sum(click_qty)) > 0

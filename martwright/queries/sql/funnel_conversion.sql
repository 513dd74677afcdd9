WITH staged AS (
    SELECT *, member IS NOT NULL AND first_purchase_at <= acquired_at + INTERVAL 168 HOUR AS is_buyer
    FROM user_acquisition
    LEFT JOIN (SELECT DISTINCT id::VARCHAR AS member FROM user_extracts) ON member = user_id
)
SELECT funnel, platform, count(*) AS visitors, count(member) AS registered,
       count(*) FILTER (is_buyer) AS buyers, count(*) FILTER (is_buyer AND purchases >= 2) AS repeat_buyers,
       buyers / visitors AS conversion_rate
FROM staged
GROUP BY funnel, platform

SELECT array_to_string(journey[greatest(len(journey) - 4, 1):], ' > ') AS closing_path, count(*) AS user_count,
       count(*) FILTER (converted) AS converted_users, converted_users / user_count AS conversion_rate
FROM user_journeys
GROUP BY closing_path

SELECT * EXCLUDE (place, n) FROM eligible_visits WHERE place = n

SELECT * FROM fact_user_log

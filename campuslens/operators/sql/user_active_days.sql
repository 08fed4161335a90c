SELECT user_id, CAST(login_time AS DATE) AS activity_date, count(*) AS launch_count
FROM login_logs WHERE login_time IS NOT NULL GROUP BY 1, 2

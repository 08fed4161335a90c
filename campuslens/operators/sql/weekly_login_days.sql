SELECT u.user_id, u.user_name, u.user_type, u.user_code, l.login_days, DATE '{T7}' AS report_start_date, DATE '{D}' AS report_end_date
FROM (SELECT user_id, count(DISTINCT CAST(login_time AS DATE)) AS login_days FROM login_logs
      WHERE login_time >= TIMESTAMP '{T7} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' GROUP BY user_id) l
JOIN app_users u ON u.user_id = l.user_id

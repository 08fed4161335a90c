SELECT user_id, login_time, logout_time, use_time, CAST(login_time AS DATE) AS session_date,
       date_sub('second', login_time, logout_time) AS duration
FROM app_sessions
WHERE user_id IS NOT NULL AND login_time IS NOT NULL

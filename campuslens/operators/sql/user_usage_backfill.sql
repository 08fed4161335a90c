SELECT s.user_id, s.login_count, s.use_time, u.user_code, u.account, u.register_time, DATE '{D}' - 1 AS report_date
FROM (SELECT user_id, count(*) AS login_count,
             CAST(sum(CASE WHEN date_sub('second', login_time, logout_time) >= 1800 THEN 0
                           ELSE date_sub('second', login_time, logout_time) END) AS BIGINT) AS use_time
      FROM app_sessions
      WHERE length(user_id) = 36 AND login_time >= TIMESTAMP '2025-08-04 00:00:00' AND login_time < TIMESTAMP '{D} 00:00:00'
        AND logout_time < TIMESTAMP '{D} 00:00:00'
      GROUP BY user_id) s
JOIN app_users u ON u.user_id = s.user_id

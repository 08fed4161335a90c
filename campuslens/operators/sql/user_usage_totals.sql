WITH h AS (
  SELECT s.user_id, s.login_count, s.use_time, u.user_code, u.account, u.register_time, DATE '{D}' - 1 AS report_date
  FROM (SELECT user_id, count(*) AS login_count,
               sum(CASE WHEN date_sub('second', login_time, logout_time) >= 1800 THEN 0
                        ELSE date_sub('second', login_time, logout_time) END) AS use_time
        FROM app_sessions
        WHERE length(user_id) = 36 AND login_time >= TIMESTAMP '2025-08-04 00:00:00' AND login_time < TIMESTAMP '{D} 00:00:00'
          AND logout_time < TIMESTAMP '{D} 00:00:00'
        GROUP BY user_id) s JOIN app_users u ON u.user_id = s.user_id),
n AS (
  SELECT s.user_id, s.login_count, s.use_time, u.user_code, u.account, u.register_time, DATE '{D}' AS report_date
  FROM (SELECT user_id, count(*) AS login_count,
               sum(CASE WHEN date_sub('second', login_time, logout_time) >= 3600 THEN 0
                        ELSE date_sub('second', login_time, logout_time) END) AS use_time
        FROM app_sessions WHERE login_time >= TIMESTAMP '{D} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' AND logout_time < TIMESTAMP '{T} 00:00:00' AND length(user_id) = 36
        GROUP BY user_id) s JOIN app_users u ON u.user_id = s.user_id)
SELECT coalesce(h.user_id, n.user_id) AS user_id,
       CAST(coalesce(h.login_count, 0) + coalesce(n.login_count, 0) AS BIGINT) AS login_count,
       CAST(coalesce(h.use_time, 0) + coalesce(n.use_time, 0) AS BIGINT) AS use_time,
       CASE WHEN h.user_id IS NOT NULL THEN h.user_code ELSE n.user_code END AS user_code,
       CASE WHEN h.user_id IS NOT NULL THEN h.account ELSE n.account END AS account,
       CASE WHEN h.user_id IS NOT NULL THEN h.register_time ELSE n.register_time END AS register_time,
       CASE WHEN h.user_id IS NOT NULL AND n.user_id IS NOT NULL THEN DATE '{D}' ELSE coalesce(h.report_date, n.report_date) END AS report_date
FROM h FULL OUTER JOIN n ON h.user_id = n.user_id

WITH totals AS (
  SELECT user_id, sum(CASE WHEN date_sub('second', login_time, logout_time) >= 1200 THEN 0
                           ELSE date_sub('second', login_time, logout_time) END) AS total
  FROM app_sessions
  WHERE user_id IS NOT NULL AND length(user_id) <= 40 AND login_time >= TIMESTAMP '{D} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' AND logout_time < TIMESTAMP '{T} 00:00:00'
  GROUP BY user_id),
b AS (SELECT CASE WHEN total >= 1800 THEN 8 WHEN total >= 600 THEN 7 WHEN total >= 180 THEN 6 WHEN total >= 90 THEN 5
                  WHEN total >= 30 THEN 4 WHEN total >= 10 THEN 3 WHEN total >= 3 THEN 2 WHEN total >= 0 THEN 1 END AS bucket
      FROM totals)
SELECT bucket,
  ['0~3秒', '3~10秒', '10~30秒', '30~90秒', '1~3分钟', '3~10分钟', '10~30分钟', '30分钟'][bucket] AS stay_time,
  count(*) AS user_count, DATE '{D}' AS report_date
FROM b WHERE bucket IS NOT NULL GROUP BY bucket

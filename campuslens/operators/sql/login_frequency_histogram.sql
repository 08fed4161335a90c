SELECT login_count, count(*) AS user_count, DATE '{D}' AS report_date
FROM (SELECT user_id, count(*) AS login_count FROM login_logs WHERE login_time >= TIMESTAMP '{D} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' GROUP BY user_id)
GROUP BY login_count

SELECT use_time_total, count(*) AS user_count, DATE '{D}' AS report_date
FROM (SELECT user_id, CAST(sum(use_time) AS BIGINT) AS use_time_total FROM app_sessions
      WHERE login_time >= TIMESTAMP '{D} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' AND use_time IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id)
GROUP BY use_time_total

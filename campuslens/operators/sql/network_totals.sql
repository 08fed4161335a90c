SELECT device_network, CAST(sum(uv) AS BIGINT) AS user_days
FROM (SELECT CAST(login_time AS DATE) AS d, device_network, count(DISTINCT user_id) AS uv
      FROM login_logs
      WHERE login_time < TIMESTAMP '{T} 00:00:00' AND device_network IS NOT NULL AND device_network <> '' AND device_network <> 'null'
      GROUP BY 1, 2)
GROUP BY device_network

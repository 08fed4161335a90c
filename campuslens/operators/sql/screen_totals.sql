SELECT device_screen, CAST(sum(uv) AS BIGINT) AS user_days
FROM (SELECT CAST(login_time AS DATE) AS d, device_screen, count(DISTINCT user_id) AS uv
      FROM login_logs
      WHERE login_time < TIMESTAMP '{T} 00:00:00' AND device_screen IS NOT NULL AND device_screen <> '' AND device_screen <> 'null'
        AND contains(device_screen, '*') AND NOT regexp_matches(device_screen, '[省市区县路]')
      GROUP BY 1, 2)
GROUP BY device_screen

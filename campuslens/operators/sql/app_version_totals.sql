SELECT os, app_version, CAST(sum(uv) AS BIGINT) AS user_days
FROM (SELECT CAST(login_time AS DATE) AS d, split_part(device_type, ' ', 1) AS os,
             string_split(device_type, ' ')[-1] AS app_version, count(DISTINCT user_id) AS uv
      FROM login_logs
      WHERE login_time < TIMESTAMP '{T} 00:00:00' AND device_type IS NOT NULL AND device_type <> '' AND device_type <> 'null'
        AND device_type LIKE '%.%.%'
      GROUP BY 1, 2, 3)
GROUP BY os, app_version

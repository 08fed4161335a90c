SELECT split_part(device_type, ' ', 1) AS os, string_split(device_type, ' ')[-1] AS app_version,
       count(DISTINCT user_id) AS uv, count(*) AS pv, DATE '{D}' AS report_date
FROM login_logs WHERE login_time >= TIMESTAMP '{D} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' GROUP BY 1, 2

SELECT split_part(device_type, ' ', 1) AS os, array_to_string(string_split(device_type, ' ')[1:4][-2:], ' ') AS model,
       count(DISTINCT user_id) AS uv, count(*) AS pv
FROM login_logs
WHERE device_type IS NOT NULL AND device_type <> '' AND NOT regexp_matches(device_type, '[省市区县]')
GROUP BY 1, 2

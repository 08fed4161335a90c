SELECT model, CAST(sum(uv) AS BIGINT) AS user_days, CAST(sum(pv) AS BIGINT) AS login_count
FROM (SELECT CAST(login_time AS DATE) AS d, split_part(device_type, ' ', 1) AS os,
             array_to_string(string_split(device_type, ' ')[1:4][-2:], ' ') AS model,
             count(DISTINCT user_id) AS uv, count(*) AS pv
      FROM login_logs
      WHERE login_time < TIMESTAMP '{T} 00:00:00' AND device_type IS NOT NULL AND device_type <> ''
        AND NOT regexp_matches(device_type, '[省市区县路]')
      GROUP BY 1, 2, 3)
GROUP BY model

WITH d AS (SELECT DISTINCT user_id, CAST(login_time AS DATE) AS day FROM login_logs
           WHERE login_time >= TIMESTAMP '{T84} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00'),
f AS (SELECT user_id,
             count(*) FILTER (WHERE day >= DATE '{T14}') = 14 AS continuous,
             count(DISTINCT date_diff('day', DATE '{T84}', day) // 7) = 12 AS loyal,
             coalesce(bool_or(day >= DATE '{T7}'), false)
               AND NOT coalesce(bool_or(day >= DATE '{T14}' AND day < DATE '{T7}'), false) AS returning,
             coalesce(bool_or(day >= DATE '{T21}' AND day < DATE '{T14}'), false)
               AND NOT coalesce(bool_or(day >= DATE '{T14}'), false) AS lost
      FROM d GROUP BY user_id),
r AS (SELECT DISTINCT user_id, province_id, city_id, area_id FROM user_reports WHERE area_id IS NOT NULL)
SELECT r.province_id, r.city_id, r.area_id, count(DISTINCT f.user_id) AS user_count, DATE '{D}' AS report_date
FROM f JOIN r ON r.user_id = f.user_id
WHERE f.continuous
GROUP BY r.province_id, r.city_id, r.area_id

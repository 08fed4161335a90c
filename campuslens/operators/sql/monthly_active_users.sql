SELECT province, city, area, count(DISTINCT user_id) AS uv, count(*) AS pv, strftime(DATE '{M}', '%Y-%m') AS active_date, 'MAU' AS count_type, DATE '{D}' AS report_date
FROM login_logs
WHERE day(DATE '{T}') = 1
  AND login_time >= TIMESTAMP '{M} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' AND province IS NOT NULL AND province <> '' AND province <> 'null' AND city IS NOT NULL AND city <> '' AND city <> 'null' AND area IS NOT NULL AND area <> '' AND area <> 'null'
GROUP BY province, city, area

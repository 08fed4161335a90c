SELECT CAST(login_time AS DATE) AS activity_date, province, city, area,
       count(DISTINCT user_id) FILTER (WHERE log_date <= CAST(login_time AS DATE)) AS published_uv,
       count(*) FILTER (WHERE log_date <= CAST(login_time AS DATE)) AS published_pv,
       count(DISTINCT user_id) AS uv, count(*) AS pv
FROM login_logs
WHERE login_time IS NOT NULL AND province IS NOT NULL AND province <> '' AND province <> 'null' AND city IS NOT NULL AND city <> '' AND city <> 'null'
  AND area IS NOT NULL AND area <> '' AND area <> 'null'
  AND NOT contains(province, '-') AND NOT contains(province, '.') AND NOT contains(province, chr(65533))
GROUP BY 1, 2, 3, 4
HAVING pv > published_pv

SELECT province, city, area, count(DISTINCT user_id) AS uv, count(*) AS pv, '{T30}~{D}' AS active_date, 'ThirtyDAU' AS count_type, DATE '{D}' AS report_date
FROM login_logs
WHERE login_time >= TIMESTAMP '{T30} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' AND province IS NOT NULL AND province <> '' AND province <> 'null' AND city IS NOT NULL AND city <> '' AND city <> 'null' AND area IS NOT NULL AND area <> '' AND area <> 'null' AND NOT contains(province, '-') AND NOT contains(province, '.') AND NOT contains(province, chr(65533))
GROUP BY province, city, area

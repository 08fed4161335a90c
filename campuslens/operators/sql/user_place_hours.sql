SELECT user_id, province, city, area, street, lng, lat, strftime(login_time, '%Y-%m-%d %H') AS time_section,
       count(*) AS login_count, DATE '{D}' AS report_date
FROM login_logs WHERE login_time >= TIMESTAMP '{D} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00' AND province IS NOT NULL AND province <> '' AND province <> 'null' AND city IS NOT NULL AND city <> '' AND city <> 'null' AND area IS NOT NULL AND area <> '' AND area <> 'null'
GROUP BY user_id, province, city, area, street, lng, lat, time_section

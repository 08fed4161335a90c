SELECT province_id, city_id, area_id, user_type, count(*) AS user_count, DATE '{D}' AS report_date
FROM user_reports
WHERE report_date = DATE '{D}'
GROUP BY province_id, city_id, area_id, user_type

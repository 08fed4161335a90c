SELECT m.module_name, strftime(v.enter_time, '%H') AS time_section, count(DISTINCT v.user_id) AS user_number,
       count(v.user_id) AS use_number, DATE '{D}' AS report_date
FROM page_views v LEFT JOIN page_map m ON m.page_name = v.page_name
WHERE v.enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00'
GROUP BY 1, 2

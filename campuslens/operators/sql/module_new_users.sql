SELECT m.module_name, count(DISTINCT v.user_id) AS new_user_count, DATE '{D}' AS report_date
FROM page_views v
JOIN page_map m ON m.page_name = v.page_name AND m.module_name IS NOT NULL
WHERE v.enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00' AND v.user_id IN (SELECT user_id FROM app_users
                                WHERE register_time >= TIMESTAMP '{D} 00:00:00' AND register_time < TIMESTAMP '{T} 00:00:00')
GROUP BY m.module_name

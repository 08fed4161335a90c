SELECT u.user_id, u.user_name, u.user_type, s.module_name, s.page_count, s.use_time, DATE '{D}' AS report_date
FROM (SELECT v.user_id, m.module_name, count(DISTINCT v.page_name) AS page_count,
             CAST(sum(CASE WHEN date_sub('second', v.enter_time, v.leave_time) IS NULL
                            OR date_sub('second', v.enter_time, v.leave_time) >= 1800 THEN 0
                           ELSE date_sub('second', v.enter_time, v.leave_time) END) AS BIGINT) AS use_time
      FROM page_views v JOIN page_map m ON m.page_name = v.page_name AND m.module_name IS NOT NULL
      WHERE v.enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00' AND v.leave_time < TIMESTAMP '{T} 00:00:00'
      GROUP BY 1, 2) s
JOIN app_users u ON u.user_id = s.user_id
WHERE s.use_time >= 0

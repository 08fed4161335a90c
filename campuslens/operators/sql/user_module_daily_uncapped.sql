SELECT u.user_id, u.user_name, u.user_type, u.user_code, s.module_name, s.view_count, s.use_time, DATE '{D}' AS report_date
FROM (SELECT v.user_id, m.module_name, count(*) AS view_count,
             CAST(sum(date_sub('second', v.enter_time, v.leave_time)) AS BIGINT) AS use_time
      FROM page_views v JOIN page_map m ON m.page_name = v.page_name AND m.module_name IS NOT NULL
      WHERE v.enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00' AND v.leave_time IS NOT NULL
      GROUP BY 1, 2) s
JOIN app_users u ON u.user_id = s.user_id

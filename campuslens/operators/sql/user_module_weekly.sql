SELECT u.user_id, u.user_name, u.user_type, u.user_code, u.phone, s.module_name, s.view_count, s.use_time,
       DATE '{T7}' AS report_start_date, DATE '{D}' AS report_end_date
FROM (SELECT v.user_id, m.module_name, count(*) AS view_count,
             CAST(sum(date_sub('second', v.enter_time, v.leave_time)) AS BIGINT) AS use_time
      FROM page_views v JOIN page_map m ON m.page_name = v.page_name AND m.module_name IS NOT NULL
      WHERE v.enter_time >= TIMESTAMP '{T7} 00:00:00' AND v.enter_time < TIMESTAMP '{T} 00:00:00'
        AND date_sub('second', v.enter_time, v.leave_time) >= 0
      GROUP BY 1, 2) s
JOIN app_users u ON u.user_id = s.user_id

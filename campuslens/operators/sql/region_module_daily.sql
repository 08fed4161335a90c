WITH per_user AS (
  SELECT u.user_id, s.module_name, s.use_time
  FROM (SELECT v.user_id, m.module_name,
               CAST(sum(CASE WHEN date_sub('second', v.enter_time, v.leave_time) IS NULL
                              OR date_sub('second', v.enter_time, v.leave_time) >= 1800 THEN 0
                             ELSE date_sub('second', v.enter_time, v.leave_time) END) AS BIGINT) AS use_time
        FROM page_views v JOIN page_map m ON m.page_name = v.page_name AND m.module_name IS NOT NULL
        WHERE v.enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00' AND v.leave_time < TIMESTAMP '{T} 00:00:00'
        GROUP BY 1, 2) s
  JOIN app_users u ON u.user_id = s.user_id
  WHERE s.use_time >= 0),
latest AS (
  SELECT DISTINCT r.user_id, r.province_id, r.city_id, r.area_id, r.user_type
  FROM user_reports r
  JOIN (SELECT user_id, max(report_date) AS rd FROM user_reports WHERE report_date <= DATE '{D}' GROUP BY user_id) x
    ON x.user_id = r.user_id AND x.rd = r.report_date)
SELECT l.province_id, l.city_id, l.area_id, l.user_type, p.module_name, count(DISTINCT p.user_id) AS user_count,
       CAST(sum(p.use_time) AS BIGINT) AS use_time, DATE '{D}' AS report_date
FROM per_user p JOIN latest l ON l.user_id = p.user_id
GROUP BY 1, 2, 3, 4, 5

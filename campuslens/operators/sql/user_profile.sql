WITH modules AS (
  SELECT v.user_id, m.module_name AS top_module
  FROM page_views v JOIN page_map m ON m.page_name = v.page_name
  WHERE v.enter_time >= TIMESTAMP '{T30} 00:00:00' AND v.enter_time < TIMESTAMP '{T} 00:00:00' AND m.module_name IS NOT NULL
  GROUP BY v.user_id, m.module_name
  QUALIFY row_number() OVER (PARTITION BY v.user_id ORDER BY count(*) DESC, m.module_name) = 1),
tags AS (
  SELECT user_id, tag AS top_tag FROM user_tags
  WHERE update_time < TIMESTAMP '{T} 00:00:00' AND tag IS NOT NULL
  GROUP BY user_id, tag
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, tag) = 1),
launches AS (
  SELECT user_id, max(login_time) AS last_login,
         count(DISTINCT CAST(login_time AS DATE)) FILTER (WHERE login_time >= TIMESTAMP '{T30} 00:00:00') AS active_days
  FROM login_logs WHERE login_time < TIMESTAMP '{T} 00:00:00' GROUP BY user_id)
SELECT u.user_id, u.user_type, l.last_login, coalesce(l.active_days, 0) AS active_days, m.top_module, t.top_tag,
       DATE '{D}' AS report_date
FROM app_users u
LEFT JOIN launches l ON l.user_id = u.user_id
LEFT JOIN modules m ON m.user_id = u.user_id
LEFT JOIN tags t ON t.user_id = u.user_id

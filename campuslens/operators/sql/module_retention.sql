WITH used AS (
  SELECT DISTINCT v.user_id, m.module_name, CAST(v.enter_time AS DATE) AS use_date
  FROM page_views v JOIN page_map m ON m.page_name = v.page_name AND m.module_name IS NOT NULL
  WHERE v.enter_time < TIMESTAMP '{T} 00:00:00'),
cohort AS (SELECT user_id, CAST(register_time AS DATE) AS cohort_date FROM app_users WHERE register_time < TIMESTAMP '{T} 00:00:00'),
x AS (SELECT c.cohort_date, u.module_name, u.user_id, date_diff('day', c.cohort_date, u.use_date) AS n
      FROM used u JOIN cohort c ON c.user_id = u.user_id)
SELECT cohort_date, module_name,
  count(DISTINCT user_id) FILTER (WHERE n = 0) AS day0,
  CASE WHEN cohort_date + 1 < DATE '{T}' THEN count(DISTINCT user_id) FILTER (WHERE n = 1) END AS day1,
  CASE WHEN cohort_date + 3 < DATE '{T}' THEN count(DISTINCT user_id) FILTER (WHERE n = 3) END AS day3,
  CASE WHEN cohort_date + 7 < DATE '{T}' THEN count(DISTINCT user_id) FILTER (WHERE n = 7) END AS day7,
  CASE WHEN cohort_date + 14 < DATE '{T}' THEN count(DISTINCT user_id) FILTER (WHERE n = 14) END AS day14,
  CASE WHEN cohort_date + 30 < DATE '{T}' THEN count(DISTINCT user_id) FILTER (WHERE n = 30) END AS day30
FROM x GROUP BY cohort_date, module_name
HAVING count(DISTINCT user_id) FILTER (WHERE n = 0) > 0

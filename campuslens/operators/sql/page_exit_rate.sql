WITH v AS (
  SELECT user_id, page_name, enter_time, leave_time FROM page_views
  WHERE enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00'
    AND page_name IS NOT NULL AND leave_time IS NOT NULL AND user_id IS NOT NULL AND length(user_id) <= 40),
f AS (SELECT page_name,
             lead(leave_time) OVER (PARTITION BY user_id ORDER BY enter_time, page_name, leave_time) AS nxt, leave_time
      FROM v),
x AS (SELECT page_name, (nxt IS NULL OR nxt > leave_time + INTERVAL 60 SECOND) AS is_exit FROM f)
SELECT page_name, count(*) AS view_count, count(*) FILTER (WHERE is_exit) AS exit_count,
       ((200 * count(*) FILTER (WHERE is_exit) + count(*)) // (2 * count(*))) / 100.0 AS exit_rate, DATE '{D}' AS report_date
FROM x GROUP BY page_name HAVING count(*) FILTER (WHERE is_exit) > 0

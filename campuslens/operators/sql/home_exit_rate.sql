WITH v AS (
  SELECT user_id, page_name, enter_time, leave_time FROM page_views
  WHERE enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00'
    AND page_name IS NOT NULL AND leave_time IS NOT NULL AND user_id IS NOT NULL AND length(user_id) <= 40),
f AS (SELECT page_name,
             lead(leave_time) OVER (PARTITION BY user_id ORDER BY enter_time, page_name, leave_time) AS nxt, leave_time
      FROM v),
x AS (SELECT page_name, (nxt IS NULL OR nxt > leave_time + INTERVAL 60 SECOND) AS is_exit FROM f)
, h AS (SELECT * FROM x WHERE page_name IN ('IndexActivity', 'IndexFragment', 'MainActivity', 'MainFragment', 'IndexController', 'IndexVC', 'MainController')),
c AS (SELECT count(*) AS av, count(*) FILTER (WHERE is_exit) AS ae,
             count(*) FILTER (WHERE page_name IN ('IndexActivity', 'IndexFragment', 'MainActivity', 'MainFragment')) AS dv,
             count(*) FILTER (WHERE is_exit AND page_name IN ('IndexActivity', 'IndexFragment', 'MainActivity', 'MainFragment')) AS de,
             count(*) FILTER (WHERE page_name IN ('IndexController', 'IndexVC', 'MainController')) AS iv,
             count(*) FILTER (WHERE is_exit AND page_name IN ('IndexController', 'IndexVC', 'MainController')) AS ie
      FROM h)
SELECT av AS all_views, ae AS all_exits, CASE WHEN av > 0 THEN ((200 * ae + av) // (2 * av)) / 100.0 END AS all_rate,
       dv AS android_views, de AS android_exits, CASE WHEN dv > 0 THEN ((200 * de + dv) // (2 * dv)) / 100.0 END AS android_rate,
       iv AS ios_views, ie AS ios_exits, CASE WHEN iv > 0 THEN ((200 * ie + iv) // (2 * iv)) / 100.0 END AS ios_rate,
       DATE '{D}' AS report_date
FROM c

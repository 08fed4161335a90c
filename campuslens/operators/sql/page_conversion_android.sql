WITH v AS (
  SELECT user_id, page_name, enter_time, leave_time FROM page_views
  WHERE enter_time >= TIMESTAMP '{T1} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00'
    AND user_id IS NOT NULL AND page_name IS NOT NULL AND enter_time IS NOT NULL AND platform = 'android'),
d AS (SELECT * FROM v ),
s AS (SELECT page_name AS from_page,
             lead(page_name) OVER (PARTITION BY user_id ORDER BY enter_time, page_name, leave_time NULLS LAST) AS to_page
      FROM d)
, e AS (SELECT from_page, to_page, count(*) AS pv FROM s WHERE to_page IS NOT NULL GROUP BY 1, 2),
b AS (SELECT CASE WHEN count(*) >= 2 THEN min(pv) END AS base FROM (SELECT pv FROM e ORDER BY pv DESC LIMIT 2)),
i AS (SELECT to_page AS page, sum(pv) AS inflow FROM e GROUP BY to_page),
r AS (SELECT e.from_page, e.to_page, e.pv,
             ((200 * e.pv + b.base) // (2 * b.base)) / 100.0 AS start_rate,
             ((200 * e.pv + i.inflow) // (2 * i.inflow)) / 100.0 AS step_rate
      FROM e JOIN i ON i.page = e.from_page CROSS JOIN b)
SELECT from_page, to_page, pv, start_rate, step_rate, 'android' AS platform, 1 AS days
FROM r WHERE from_page <> to_page AND start_rate IS NOT NULL AND start_rate <= 1 AND step_rate <= 1

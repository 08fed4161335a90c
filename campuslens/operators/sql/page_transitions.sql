WITH v AS (
  SELECT user_id, page_name, enter_time, leave_time FROM page_views
  WHERE enter_time >= TIMESTAMP '{T1} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00'
    AND user_id IS NOT NULL AND page_name IS NOT NULL AND enter_time IS NOT NULL ),
d AS (SELECT * FROM v ),
s AS (SELECT page_name AS from_page,
             lead(page_name) OVER (PARTITION BY user_id ORDER BY enter_time, page_name, leave_time NULLS LAST) AS to_page
      FROM d)
SELECT from_page, to_page, count(*) AS pv FROM s WHERE to_page IS NOT NULL GROUP BY 1, 2

WITH v AS (
  SELECT p.user_id, p.page_name, p.enter_time, p.leave_time, m.layer
  FROM page_views p JOIN page_map m ON m.page_name = p.page_name AND m.layer IS NOT NULL
  WHERE p.enter_time >= TIMESTAMP '{T1} 00:00:00' AND p.enter_time < TIMESTAMP '{T} 00:00:00' AND p.user_id IS NOT NULL),
s AS (
  SELECT user_id, layer, list(layer) OVER w AS ls, list(page_name) OVER w AS ps
  FROM v
  WINDOW w AS (PARTITION BY user_id ORDER BY enter_time, page_name, leave_time NULLS LAST
               ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING)),
m AS (
  SELECT user_id, ps, array_to_string(list_transform(ls, lambda x: CAST(x AS VARCHAR)), '') AS d
  FROM s WHERE layer = 1),
e AS (
  SELECT user_id, ps,
    CASE
         WHEN starts_with(d, '123432345') THEN [[1, 2, 3, 4], [1, 6, 7, 8, 9]]
         WHEN starts_with(d, '123434345') THEN [[1, 2, 3, 4], [1, 2, 5, 6], [1, 2, 7, 8, 9]]
         WHEN starts_with(d, '123234345') THEN [[1, 2, 3], [1, 4, 5, 6], [1, 7, 8, 9]]
         WHEN starts_with(d, '123232345') THEN [[1, 2, 3], [1, 4, 5], [1, 6, 7, 8, 9]]
         WHEN starts_with(d, '12343434') THEN [[1, 2, 3, 4], [1, 2, 5, 6], [1, 2, 7, 8]]
         WHEN starts_with(d, '12323434') THEN [[1, 2, 3], [1, 4, 5, 6], [1, 4, 7, 8]]
         WHEN starts_with(d, '12323234') THEN [[1, 2, 3], [1, 4, 5], [1, 6, 7, 8]]
         WHEN starts_with(d, '1232345') THEN [[1, 2, 3], [1, 4, 5, 6, 7]]
         WHEN starts_with(d, '1234345') THEN [[1, 2, 3, 4], [1, 2, 5, 6, 7]]
         WHEN starts_with(d, '123434') THEN [[1, 2, 3, 4], [1, 2, 5, 6]]
         WHEN starts_with(d, '123234') THEN [[1, 2, 3], [1, 4, 5, 6]]
         WHEN starts_with(d, '12345') THEN [[1, 2, 3, 4, 5]]
         WHEN starts_with(d, '12323') THEN [[1, 2, 3], [1, 4, 5]]
         WHEN starts_with(d, '1234') THEN [[1, 2, 3, 4]]
         WHEN starts_with(d, '123') THEN [[1, 2, 3]]
         WHEN starts_with(d, '12') THEN [[1, 2]]
    END AS pos
  FROM m),
emitted AS (
  SELECT user_id, array_to_string(list_transform(path, lambda i: ps[i]), '-') AS path
  FROM (SELECT user_id, ps, unnest(pos) AS path FROM e WHERE pos IS NOT NULL))
SELECT user_id, path, count(*) AS path_count FROM emitted GROUP BY user_id, path

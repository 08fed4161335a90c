WITH r AS (SELECT DISTINCT ON ("offset") "offset", value FROM api_log),
p AS (SELECT CASE WHEN length(value) >= 2 AND starts_with(value, '"') AND ends_with(value, '"')
                  THEN string_split(value[2:length(value) - 1], '","') END AS f
      FROM r),
c AS (SELECT f[8] AS user_id, f[5] AS path,
             CASE WHEN regexp_matches(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN try_strptime(f[7], '%Y-%m-%d %H:%M:%S') END AS call_time
      FROM p WHERE len(f) IN (15, 16)),
d AS (SELECT user_id, path, string_split(path, '/') AS seg FROM c
      WHERE call_time >= TIMESTAMP '{D} 00:00:00' AND call_time < TIMESTAMP '{T} 00:00:00'),
a AS (SELECT user_id, seg[-1] = 'pointdetail' AS checkin, seg[-1] = 'createhomework' AS homework,
             path = '/api/v2/classes/createnotice' AS notice, seg[-1] = 'events' AS post,
             coalesce(len(seg) >= 2 AND seg[-2] = 'events', false) AS "like"
      FROM d),
u AS (SELECT user_id, count(*) FILTER (WHERE "like") AS likes FROM a GROUP BY user_id)
SELECT
  (SELECT count(DISTINCT user_id) FROM a WHERE checkin) AS checkin_users, (SELECT count(*) FROM a WHERE checkin) AS checkin_calls,
  (SELECT count(DISTINCT user_id) FROM a WHERE homework) AS homework_users, (SELECT count(*) FROM a WHERE homework) AS homework_calls,
  (SELECT count(DISTINCT user_id) FROM a WHERE notice) AS notice_users, (SELECT count(*) FROM a WHERE notice) AS notice_calls,
  (SELECT count(DISTINCT user_id) FROM a WHERE post) AS post_users, (SELECT count(*) FROM a WHERE post) AS post_calls,
  (SELECT CAST(coalesce(sum(likes), 0) AS BIGINT) FROM u WHERE likes <= 50) AS like_effective,
  (SELECT count(*) FROM a WHERE "like") AS like_calls,
  DATE '{D}' AS report_date

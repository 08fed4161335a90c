WITH r AS (SELECT DISTINCT ON ("offset") "offset", value FROM api_log),
p AS (SELECT "offset", CASE WHEN length(value) >= 2 AND starts_with(value, '"') AND ends_with(value, '"')
                           THEN string_split(value[2:length(value) - 1], '","') END AS f FROM r),
c AS (SELECT "offset", f[8] AS user_id, f[5] AS path, len(f) AS n,
             CASE WHEN regexp_matches(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN try_strptime(f[7], '%Y-%m-%d %H:%M:%S') END AS call_time,
             CASE WHEN len(f) = 16 THEN f[16] WHEN length(f[5]) > 18 THEN substr(f[5], 19) END AS item_id
      FROM p WHERE len(f) IN (15, 16))
SELECT "offset", 'topic' AS kind, user_id, item_id, call_time AS event_time FROM c
WHERE n = 15 AND contains(path, '/api/v2/topics/my') AND user_id <> ''
UNION ALL
SELECT "offset", 'question', user_id, item_id, call_time FROM c
WHERE n = 16 AND contains(path, '/api/v1/getAllOtherAnswerInf') AND user_id <> ''

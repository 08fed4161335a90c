WITH r AS (SELECT DISTINCT ON ("offset") "offset", value FROM api_log),
p AS (SELECT "offset", CASE WHEN length(value) >= 2 AND starts_with(value, '"') AND ends_with(value, '"')
                           THEN string_split(value[2:length(value) - 1], '","') END AS f FROM r),
c AS (SELECT "offset", f[8] AS user_id, f[5] AS path, len(f) AS n,
             CASE WHEN regexp_matches(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN try_strptime(f[7], '%Y-%m-%d %H:%M:%S') END AS call_time,
             CASE WHEN len(f) = 16 THEN f[16] WHEN length(f[5]) > 18 THEN substr(f[5], 19) END AS item_id
      FROM p WHERE len(f) IN (15, 16)),
ev AS (SELECT c."offset", c.user_id, c.call_time AS t, a.tags AS text FROM c JOIN articles a ON c.item_id = CAST(a.article_id AS VARCHAR)
       WHERE c.n = 16 AND contains(c.path, '/v1/getAd') AND c.user_id <> '' AND c.call_time IS NOT NULL),
i AS (SELECT DISTINCT "offset", user_id, tag, t FROM ev, unnest(string_split(coalesce(text, ''), ';')) AS u(tag) WHERE tag <> ''),
k AS (SELECT DISTINCT user_id, tag, t FROM i),
earlier AS (SELECT k.user_id, k.tag, k.t, j.t AS p FROM k JOIN k j ON j.user_id = k.user_id AND j.tag = k.tag AND j.t < k.t
            UNION ALL
            SELECT k.user_id, k.tag, k.t, g.update_time FROM k JOIN user_tags g
              ON g.tag_kind = 'article' AND g.user_id = k.user_id AND g.tag = k.tag AND g.update_time < k.t),
pv AS (SELECT k.user_id, k.tag, k.t, max(e.p) AS p FROM k LEFT JOIN earlier e ON e.user_id = k.user_id AND e.tag = k.tag AND e.t = k.t
       GROUP BY k.user_id, k.tag, k.t),
x AS (
SELECT DISTINCT pv.user_id, pv.tag, a.article_id
FROM pv JOIN articles a ON contains(a.tags, pv.tag)
WHERE pv.p IS NULL AND a.created_at > CAST(CAST(pv.t AS DATE) - 50 AS TIMESTAMP) AND a.created_at <= pv.t
  AND NOT EXISTS (SELECT 1 FROM item_reads r WHERE r.item_kind = 'article' AND r.user_id = pv.user_id AND r.item_id = a.article_id)
UNION
SELECT DISTINCT pv.user_id, pv.tag, a.article_id
FROM pv JOIN articles a ON contains(a.tags, pv.tag)
WHERE pv.p IS NOT NULL AND a.created_at > pv.p AND a.created_at > CAST(CAST(pv.t AS DATE) - 50 AS TIMESTAMP) AND a.created_at <= pv.t
  AND NOT EXISTS (SELECT 1 FROM item_reads r WHERE r.item_kind = 'article' AND r.user_id = pv.user_id AND r.item_id = a.article_id))
SELECT DISTINCT article_id, user_id FROM x

WITH c AS (SELECT DISTINCT ON ("offset") "offset", string_split(value[2:length(value) - 1], '","') AS f FROM api_log
           WHERE length(value) >= 2 AND starts_with(value, '"') AND ends_with(value, '"')),
r AS (SELECT f[8] AS user_id, a.article_id FROM c JOIN articles a ON f[16] = CAST(a.article_id AS VARCHAR)
      WHERE len(f) = 16 AND contains(f[5], '/v1/getAd')
        AND regexp_matches(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND try_strptime(f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL
      UNION
      SELECT user_id, article_id FROM item_reads JOIN articles ON item_id = article_id WHERE item_kind = 'article'),
k AS (SELECT DISTINCT user_id, article_id FROM r WHERE user_id <> ''),
n AS (SELECT article_id, count(*) AS readers FROM k GROUP BY 1),
p AS (SELECT a.article_id, b.article_id AS related_id, count(*) AS common_readers
      FROM k a JOIN k b ON a.user_id = b.user_id AND a.article_id <> b.article_id GROUP BY 1, 2),
s AS (SELECT p.*, common_readers / (x.readers + y.readers - common_readers) AS similarity
      FROM p JOIN n x ON x.article_id = p.article_id JOIN n y ON y.article_id = p.related_id)
SELECT article_id, related_id, row_number() OVER (PARTITION BY article_id ORDER BY similarity DESC, related_id) AS place,
       common_readers, similarity
FROM s QUALIFY place <= 10

SELECT count(*) FILTER (WHERE post_kind = 'question') AS question_count,
       count(*) FILTER (WHERE post_kind = 'answer') AS answer_count,
       DATE '{D}' AS report_date
FROM posts
WHERE created_at >= TIMESTAMP '{D} 00:00:00' AND created_at < TIMESTAMP '{T} 00:00:00' AND content IS NOT NULL
HAVING question_count > 0 AND answer_count > 0

SELECT u.user_code, u.user_name, count(*) AS question_count, DATE '{D}' AS report_date
FROM posts q JOIN app_users u ON u.user_id = q.user_id
WHERE q.post_kind = 'question' AND q.created_at >= TIMESTAMP '{D} 00:00:00' AND q.created_at < TIMESTAMP '{T} 00:00:00'
GROUP BY u.user_code, u.user_name

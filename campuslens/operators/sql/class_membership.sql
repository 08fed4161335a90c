WITH cls AS (
  SELECT class_id, min(school_id) AS school_id FROM class_records
  WHERE record_kind = 'class' AND created_at < TIMESTAMP '{T} 00:00:00' GROUP BY class_id),
kids AS (
  SELECT DISTINCT class_id, student_id FROM class_records
  WHERE record_kind = 'student' AND created_at < TIMESTAMP '{T} 00:00:00' AND class_id IS NOT NULL AND student_id IS NOT NULL),
adults AS (
  SELECT class_id, user_id, 'teacher' AS role FROM class_records
  WHERE record_kind = 'teacher' AND created_at < TIMESTAMP '{T} 00:00:00'
  UNION
  SELECT k.class_id, p.user_id, 'parent' FROM class_records p JOIN kids k ON k.student_id = p.student_id
  WHERE p.record_kind = 'parent' AND p.created_at < TIMESTAMP '{T} 00:00:00'),
a AS (
  SELECT a.class_id, count(*) AS adult_count, count(*) FILTER (WHERE u.is_registered = 1) AS registered_adult_count
  FROM adults a LEFT JOIN app_users u ON u.user_id = a.user_id WHERE a.user_id IS NOT NULL GROUP BY a.class_id),
k AS (SELECT class_id, count(*) AS student_count FROM kids GROUP BY class_id)
SELECT c.class_id, c.school_id, k.student_count, a.adult_count, a.registered_adult_count, DATE '{D}' AS report_date
FROM cls c JOIN k ON k.class_id = c.class_id JOIN a ON a.class_id = c.class_id
WHERE a.registered_adult_count > 0

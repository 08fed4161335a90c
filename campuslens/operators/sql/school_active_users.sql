WITH known AS (SELECT * FROM class_records WHERE created_at < TIMESTAMP '{T} 00:00:00'),
members AS (
  SELECT school_id, 'teacher' AS role, user_id FROM known WHERE record_kind = 'teacher'
  UNION
  SELECT s.school_id, 'parent', p.user_id FROM known p JOIN known s ON s.student_id = p.student_id
  WHERE p.record_kind = 'parent' AND s.record_kind = 'student')
SELECT s.school_id, s.school_name, m.role, count(*) AS member_count,
       count(*) FILTER (WHERE m.user_id IN (
         SELECT user_id FROM login_logs
         WHERE login_time >= TIMESTAMP '{T30} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00')) AS active_count,
       DATE '{D}' AS report_date
FROM members m JOIN schools s ON s.school_id = m.school_id
WHERE m.user_id IS NOT NULL
GROUP BY s.school_id, s.school_name, m.role

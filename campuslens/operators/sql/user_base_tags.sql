WITH cls AS (SELECT class_id, school_id FROM class_records WHERE record_kind = 'class'),
teaching AS (
  SELECT r.user_id, max(s.school_type) AS teacher_type
  FROM class_records r JOIN cls c ON c.class_id = r.class_id JOIN schools s ON s.school_id = c.school_id
  WHERE r.record_kind = 'teacher' GROUP BY r.user_id),
raising AS (
  SELECT r.user_id, max(s.school_type) AS parent_type
  FROM class_records r JOIN class_records k ON k.student_id = r.student_id AND k.record_kind = 'student'
  JOIN cls c ON c.class_id = k.class_id JOIN schools s ON s.school_id = c.school_id
  WHERE r.record_kind = 'parent' GROUP BY r.user_id),
roles AS (
  SELECT user_id, user_type, province_id, city_id, area_id FROM user_reports WHERE area_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY report_date DESC, user_type DESC, province_id DESC,
                                                           city_id DESC, area_id DESC NULLS LAST) = 1),
tagged AS (
  SELECT roles.*, CASE WHEN user_type = 0 THEN '0' WHEN user_type = 2 THEN teacher_type WHEN user_type = 1 THEN parent_type
            WHEN user_type = 3 THEN greatest(teacher_type, parent_type) END AS school_type
  FROM roles LEFT JOIN teaching USING (user_id) LEFT JOIN raising USING (user_id))
SELECT * FROM tagged WHERE school_type IS NOT NULL

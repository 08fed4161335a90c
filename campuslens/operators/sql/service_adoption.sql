WITH has AS (
  SELECT school_id, CASE record_kind WHEN 'payment' THEN 1 WHEN 'face_card' THEN 2 ELSE 3 END AS product
  FROM service_records
  WHERE record_time < TIMESTAMP '{T} 00:00:00'
    AND (record_kind = 'payment' AND product_code = '123547' OR record_kind IN ('face_card', 'card') AND card_id <> '-1')),
uses AS (
  SELECT school_id, product FROM has WHERE product = 1
  UNION ALL
  SELECT k.school_id, 2 FROM service_records f JOIN class_records k ON k.student_id = f.student_id
  WHERE f.record_kind = 'face_swipe' AND f.record_time < TIMESTAMP '{T} 00:00:00' AND f.card_id NOT IN ('-1', '0')
    AND k.record_kind = 'student'
  UNION ALL
  SELECT school_id, 3 FROM schools WHERE swipe_table_created_at < TIMESTAMP '{T} 00:00:00'),
named AS (
  SELECT * FROM schools
  WHERE area_id IS NOT NULL AND province_name IS NOT NULL AND city_name IS NOT NULL AND area_name IS NOT NULL),
h AS (
  SELECT s.area_id, s.province_name, s.city_name, s.area_name, h.product, count(DISTINCT h.school_id) AS schools_with
  FROM has h JOIN named s ON s.school_id = h.school_id GROUP BY ALL),
u AS (
  SELECT s.area_id, s.province_name, s.city_name, s.area_name, u.product, count(DISTINCT u.school_id) AS schools_using
  FROM uses u JOIN named s ON s.school_id = u.school_id GROUP BY ALL)
SELECT h.*, coalesce(u.schools_using, 0) AS schools_using, DATE '{D}' AS report_date
FROM h LEFT JOIN u ON u.area_id = h.area_id AND u.province_name = h.province_name AND u.city_name = h.city_name
                  AND u.area_name = h.area_name AND u.product = h.product

WITH units AS (
  SELECT school_id, 1 AS product, money_cents, coupon_cents FROM service_records
  WHERE record_kind = 'payment' AND record_time < TIMESTAMP '{T} 00:00:00' AND product_code = '123547'
  UNION ALL
  SELECT school_id, CASE record_kind WHEN 'face_card' THEN 2 ELSE 3 END, 0, 0 FROM service_records
  WHERE record_kind IN ('face_card', 'card') AND record_time < TIMESTAMP '{T} 00:00:00' AND card_id <> '-1')
SELECT s.area_id, s.province_name, s.city_name, s.area_name, u.product, count(*) AS units,
       CAST(coalesce(sum(u.money_cents), 0) / 100 AS DECIMAL(18, 2)) AS cash,
       CAST(coalesce(sum(u.coupon_cents), 0) / 100 AS DECIMAL(18, 2)) AS coupon,
       DATE '{D}' AS report_date
FROM units u JOIN schools s ON s.school_id = u.school_id
WHERE s.area_id IS NOT NULL AND s.province_name IS NOT NULL AND s.city_name IS NOT NULL AND s.area_name IS NOT NULL
GROUP BY s.area_id, s.province_name, s.city_name, s.area_name, u.product

SELECT row_number() OVER (ORDER BY school_id) AS row_id, school_id, count(DISTINCT class_id) AS class_count,
       DATE '{D}' AS report_date
FROM class_records
WHERE record_kind = 'class' AND created_at < TIMESTAMP '{T} 00:00:00' AND status = 1 AND school_id IS NOT NULL
GROUP BY school_id

SELECT s.school_id, s.school_name, c.card_count, coalesce(w.swipe_count, 0) AS swipe_count, DATE '{D}' AS report_date
FROM schools s
JOIN (SELECT school_id, count(*) AS card_count FROM service_records
      WHERE record_kind = 'card' AND record_time < TIMESTAMP '{T} 00:00:00' GROUP BY school_id) c ON c.school_id = s.school_id
LEFT JOIN (SELECT school_id, count(*) AS swipe_count FROM service_records
           WHERE record_kind = 'card_swipe' AND swipe_type = 1
             AND record_time >= TIMESTAMP '{D} 00:00:00' AND record_time < TIMESTAMP '{T} 00:00:00'
           GROUP BY school_id) w ON w.school_id = s.school_id
WHERE s.swipe_table_created_at IS NOT NULL

SELECT row_number() OVER (ORDER BY area_id NULLS FIRST, province_name NULLS FIRST, city_name NULLS FIRST,
                                   area_name NULLS FIRST, school_type NULLS FIRST) AS row_id,
       area_id, province_name, city_name, area_name, school_type, count(*) AS school_count, DATE '{D}' AS report_date
FROM schools
WHERE created_at < TIMESTAMP '{T} 00:00:00'
GROUP BY area_id, province_name, city_name, area_name, school_type

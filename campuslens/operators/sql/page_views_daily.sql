SELECT page_name, count(*) AS view_count, DATE '{D}' AS report_date
FROM page_views WHERE enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00' AND page_name IS NOT NULL AND page_name <> '' GROUP BY page_name

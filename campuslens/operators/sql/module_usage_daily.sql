SELECT m.module_name, CAST(sum(p.uv) AS BIGINT) AS user_count, CAST(sum(p.pv) AS BIGINT) AS use_count, DATE '{D}' AS report_date
FROM (SELECT page_name, count(DISTINCT user_id) AS uv, count(user_id) AS pv FROM page_views WHERE enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00' GROUP BY page_name) p
LEFT JOIN page_map m ON m.page_name = p.page_name
GROUP BY m.module_name

SELECT class_id, CAST(sum(use_time) AS BIGINT) AS total_time, count(*) AS view_count, DATE '{D}' AS report_date
FROM (SELECT DISTINCT * FROM live_views WHERE log_date = DATE '{D}')
GROUP BY class_id

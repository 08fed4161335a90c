SELECT user_id, class_id, camera_id, start_time, end_time, use_time, CAST(start_time AS DATE) AS view_date
FROM live_views
WHERE user_id IS NOT NULL AND class_id IS NOT NULL AND start_time IS NOT NULL

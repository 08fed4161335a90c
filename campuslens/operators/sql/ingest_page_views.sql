SELECT user_id, page_name, function_name, enter_time, leave_time, platform, CAST(enter_time AS DATE) AS view_date
FROM page_views
WHERE user_id IS NOT NULL AND page_name IS NOT NULL AND enter_time IS NOT NULL

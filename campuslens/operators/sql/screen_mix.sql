SELECT device_screen, count(DISTINCT user_id) AS uv, count(*) AS pv
FROM login_logs
WHERE device_screen IS NOT NULL AND device_screen <> '' AND contains(device_screen, '*')
GROUP BY device_screen

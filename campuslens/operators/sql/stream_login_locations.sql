SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
       login_time, province, city, area, street, lng, lat
FROM login_logs
WHERE device_network IS NOT NULL AND device_network <> ''
  AND city IS NOT NULL AND city <> '' AND city <> 'null' AND NOT contains(city, chr(65533))

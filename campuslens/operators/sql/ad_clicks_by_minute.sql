SELECT s.ad_name, strftime(v.enter_time, '%H:%M') AS click_time_section, count(v.user_id) AS click_number,
       count(DISTINCT v.user_id) AS user_number, DATE '{D}' AS report_date
FROM page_views v
JOIN (VALUES ('home_banner', 'banner_ad_top'), ('class_banner', 'banner_ad_mid')) s(ad_name, marker)
  ON contains(v.function_name, s.marker)
WHERE v.enter_time >= TIMESTAMP '{D} 00:00:00' AND enter_time < TIMESTAMP '{T} 00:00:00'
GROUP BY 1, 2

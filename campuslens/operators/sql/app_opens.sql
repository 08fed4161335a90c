SELECT 'd' AS period, count(*) FILTER (WHERE login_time >= TIMESTAMP '{D} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00') AS open_count, DATE '{D}' AS report_date FROM login_logs
UNION ALL
SELECT 'w', count(*) FILTER (WHERE login_time >= TIMESTAMP '{T7} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00'), DATE '{D}'
FROM login_logs HAVING dayofweek(DATE '{T}') = 1
UNION ALL
SELECT 'm', count(*) FILTER (WHERE login_time >= TIMESTAMP '{M} 00:00:00' AND login_time < TIMESTAMP '{T} 00:00:00'), DATE '{D}'
FROM login_logs HAVING day(DATE '{T}') = 1

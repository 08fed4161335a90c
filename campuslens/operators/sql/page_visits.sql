WITH v AS (SELECT user_id, page_name, enter_time, greatest(max(leave_time), enter_time) AS ended FROM page_views
           WHERE user_id IS NOT NULL AND page_name IS NOT NULL AND enter_time IS NOT NULL GROUP BY user_id, page_name, enter_time),
p AS (SELECT *, max(ended) OVER (PARTITION BY user_id ORDER BY enter_time, page_name
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM v),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR enter_time > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY enter_time, page_name ROWS UNBOUNDED PRECEDING) AS visit FROM p)
SELECT user_id, min(enter_time) AS visit_start, max(ended) AS visit_end, count(*) AS view_count,
       arg_min(page_name, (enter_time, page_name)) AS entry_page, arg_max(page_name, (enter_time, page_name)) AS exit_page
FROM n GROUP BY user_id, visit

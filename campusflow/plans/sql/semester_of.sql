SELECT DISTINCT id, submit_time,
       CASE WHEN submit_time IS NOT NULL THEN
         year(submit_time) || '-' || (year(submit_time) + 1) || '-'
         || CASE WHEN month(submit_time) < 8 THEN '1' ELSE '2' END END AS semester
FROM homework_log

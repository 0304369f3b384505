-- Means are counted in millionths, so that halves round up exactly.
WITH judged AS (
  SELECT h.course_selection_id AS id, count(*) AS n, count(*) FILTER (h.submit_time > d.due_time) AS late
  FROM homework_log h JOIN homework_deadline d ON d.homework_id = h.id
  WHERE h.submit_time IS NOT NULL AND d.due_time IS NOT NULL GROUP BY 1),
totals AS (
  SELECT course_selection_id AS id, CAST(arg_max(coalesce(total_score, -1), id) * 100 AS BIGINT) AS cents
  FROM score_record GROUP BY 1),
sums AS (
  SELECT c.course_id, c.semester, sum(n) AS n, sum(late) AS late,
         sum(cents) FILTER (late > 0 AND cents >= 0) AS lc, count(*) FILTER (late > 0 AND cents >= 0) AS ln,
         sum(cents) FILTER (late = 0 AND cents >= 0) AS oc, count(*) FILTER (late = 0 AND cents >= 0) AS tn
  FROM (SELECT DISTINCT id, course_id, semester FROM course_selection) c
  JOIN judged USING (id) LEFT JOIN totals USING (id) GROUP BY ALL),
means AS (
  SELECT *, (2000000 * late + n) // (2 * n) AS share, (20000 * lc + ln) // (2 * nullif(ln, 0)) AS ml,
         (20000 * oc + tn) // (2 * nullif(tn, 0)) AS mo FROM sums)
SELECT course_id, semester, CAST(n AS BIGINT) AS submissions, CAST(late AS BIGINT) AS late,
       CAST(share / 1e6 AS DECIMAL(7,6)) AS late_share, CAST(ml / 1e6 AS DECIMAL(9,6)) AS avg_total_late,
       CAST(mo / 1e6 AS DECIMAL(9,6)) AS avg_total_on_time,
       CAST((ml - mo) / 1e6 AS DECIMAL(10,6)) AS total_effect
FROM means

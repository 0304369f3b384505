-- Means are counted in millionths, so that halves round up exactly.
WITH work AS (
  SELECT course_selection_id AS id, 'h' AS kind, CAST(score * 100 AS BIGINT) AS cents FROM homework_log
  UNION ALL SELECT course_selection_id, 'q', CAST(score * 100 AS BIGINT) FROM quiz_log),
sums AS (
  SELECT id, count(*) FILTER (kind = 'h') AS hc, count(*) FILTER (kind = 'q') AS qc,
         sum(cents) FILTER (kind = 'h') AS hs, nullif(count(cents) FILTER (kind = 'h'), 0) AS hn,
         sum(cents) FILTER (kind = 'q') AS qs, nullif(count(cents) FILTER (kind = 'q'), 0) AS qn
  FROM work GROUP BY id)
SELECT c.id AS course_selection_id, c.student_id, c.semester, c.course_id, hc AS homework_count,
       CAST((20000 * hs + hn) // (2 * hn) / 1e6 AS DECIMAL(9,6)) AS homework_avg, qc AS quiz_count,
       CAST((20000 * qs + qn) // (2 * qn) / 1e6 AS DECIMAL(9,6)) AS quiz_avg,
       (SELECT s.usual_score FROM score_record s WHERE s.course_selection_id = c.id
        ORDER BY s.id DESC LIMIT 1) AS usual_score
FROM (SELECT DISTINCT id, student_id, semester, course_id FROM course_selection) c JOIN sums USING (id)

WITH terms AS (SELECT semester_id, row_number() OVER (ORDER BY semester_id) AS n FROM semester),
present AS (
  SELECT DISTINCT c.student_id, s.dept_id, c.semester
  FROM course_selection c JOIN student s USING (student_id) JOIN semester m ON m.semester_id = c.semester),
entry AS (SELECT student_id, dept_id, min(semester) AS cohort FROM present GROUP BY ALL),
sizes AS (SELECT cohort, dept_id, count(*) AS cohort_size FROM entry GROUP BY ALL)
SELECT z.cohort, z.dept_id, m.semester_id AS semester,
       CAST(m.n - f.n AS INTEGER) AS term_number,
       z.cohort_size, count(p.student_id) AS enrolled,
       CAST((2000000 * count(p.student_id) + z.cohort_size) // (2 * z.cohort_size) / 1e6 AS DECIMAL(7,6)) AS retention
FROM sizes z JOIN terms f ON f.semester_id = z.cohort
JOIN terms m ON m.semester_id BETWEEN z.cohort AND (SELECT max(semester_id) FROM semester WHERE is_current)
JOIN entry e ON e.cohort = z.cohort AND e.dept_id = z.dept_id
LEFT JOIN present p ON p.student_id = e.student_id AND p.semester = m.semester_id
GROUP BY z.cohort, z.dept_id, m.semester_id, m.n, f.n, z.cohort_size

WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1)
SELECT e.student_id, e.course_id, count(DISTINCT e.semester)::BIGINT AS attempts,
       max(s.total_score) AS best_total,
       string_agg(DISTINCT e.semester, ',' ORDER BY e.semester) AS semesters
FROM enr e LEFT JOIN sc s ON s.course_selection_id = e.id
GROUP BY e.student_id, e.course_id
HAVING count(DISTINCT e.semester) >= 2

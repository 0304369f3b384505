WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1)
SELECT e.id, e.student_id, e.semester, e.course_id, c.course_name,
       s.usual_score, s.final_score, s.total_score
FROM enr e JOIN course c ON e.course_id = c.course_id
LEFT JOIN sc s ON s.course_selection_id = e.id

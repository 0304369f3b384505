WITH enr AS (SELECT DISTINCT id, course_id, semester, student_id FROM course_selection)
SELECT s.id AS score_id, s.course_selection_id, e.course_id, e.semester, e.student_id, st.name,
       s.usual_score, s.final_score,
       CAST(s.usual_score * 0.4 + s.final_score * 0.6 AS DECIMAL(5, 2)) AS total_score
FROM score_record s JOIN enr e ON e.id = s.course_selection_id
JOIN student st ON st.student_id = e.student_id

WITH enr AS (SELECT DISTINCT * FROM course_selection)
SELECT e.id, e.student_id, e.semester, e.course_id, e.staff_id, c.course_name, c.credit,
       t.name AS teacher_name
FROM enr e JOIN course c ON e.course_id = c.course_id JOIN teacher t ON e.staff_id = t.staff_id

SELECT o.staff_id, o.semester, o.course_id, c.course_name, c.credit, c.credit_hours, c.dept_id,
       d.dept_name
FROM class_offering o JOIN course c ON o.course_id = c.course_id
JOIN department d ON c.dept_id = d.dept_id

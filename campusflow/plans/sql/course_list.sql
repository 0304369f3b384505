SELECT c.course_id, c.course_name, c.credit, c.credit_hours, c.dept_id, d.dept_name
FROM course c JOIN department d ON c.dept_id = d.dept_id
ORDER BY c.course_id

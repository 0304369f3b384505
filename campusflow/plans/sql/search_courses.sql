SELECT c.course_id, c.course_name, c.credit, c.credit_hours, c.dept_id, d.dept_name,
       string_agg(DISTINCT t.name, ',' ORDER BY t.name) AS teachers,
       string_agg(DISTINCT t.staff_id, ',' ORDER BY t.staff_id) AS staff_ids,
       string_agg(DISTINCT o.semester, ',' ORDER BY o.semester) AS semesters
FROM course c JOIN department d ON c.dept_id = d.dept_id
LEFT JOIN class_offering o ON o.course_id = c.course_id
LEFT JOIN teacher t ON t.staff_id = o.staff_id
GROUP BY c.course_id, c.course_name, c.credit, c.credit_hours, c.dept_id, d.dept_name

WITH taught AS (
  SELECT o.course_id, string_agg(DISTINCT t.name, ',' ORDER BY t.name) AS teachers,
         string_agg(DISTINCT t.staff_id, ',' ORDER BY t.staff_id) AS staff_ids
  FROM class_offering o JOIN teacher t ON o.staff_id = t.staff_id
  GROUP BY o.course_id)
SELECT c.course_id, c.course_name, c.credit, c.credit_hours, c.dept_id, d.dept_name,
       tg.teachers, tg.staff_ids
FROM course c JOIN department d ON c.dept_id = d.dept_id
LEFT JOIN taught tg ON tg.course_id = c.course_id

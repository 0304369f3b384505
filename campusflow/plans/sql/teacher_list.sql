SELECT t.staff_id, t.name, d.dept_name, t.professional_ranks
FROM teacher t JOIN department d ON t.dept_id = d.dept_id
ORDER BY t.staff_id

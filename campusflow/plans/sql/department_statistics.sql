SELECT d.dept_id, d.dept_name,
       COALESCE((SELECT count(DISTINCT course_id) FROM course c WHERE c.dept_id = d.dept_id), 0)::BIGINT AS course_count,
       COALESCE((SELECT count(DISTINCT student_id) FROM student s WHERE s.dept_id = d.dept_id), 0)::BIGINT AS student_count,
       COALESCE((SELECT count(DISTINCT staff_id) FROM teacher t WHERE t.dept_id = d.dept_id), 0)::BIGINT AS teacher_count
FROM department d

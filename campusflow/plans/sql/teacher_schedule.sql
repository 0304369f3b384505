SELECT o.staff_id, o.semester, o.course_id, c.course_name, o.class_time
FROM class_offering o JOIN course c ON o.course_id = c.course_id
ORDER BY o.staff_id, o.semester DESC, o.course_id

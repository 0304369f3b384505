SELECT DISTINCT student_id, semester FROM course_selection ORDER BY student_id, semester

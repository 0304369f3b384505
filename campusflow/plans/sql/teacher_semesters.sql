SELECT p.staff_id, p.semester, s.is_current, s.created_at
FROM (SELECT DISTINCT staff_id, semester FROM class_offering) p
JOIN semester s ON s.semester_id = p.semester
ORDER BY p.staff_id, p.semester DESC

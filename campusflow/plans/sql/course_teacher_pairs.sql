SELECT p.course_id, p.staff_id, COALESCE(t.name, '') AS name
FROM (SELECT DISTINCT course_id, staff_id FROM class_offering) p
LEFT JOIN teacher t ON t.staff_id = p.staff_id

WITH o AS (SELECT DISTINCT staff_id, semester, course_id FROM class_offering),
h AS (SELECT o.staff_id, o.semester, count(*) AS offerings, COALESCE(sum(c.credit_hours), 0) AS hours
      FROM o LEFT JOIN course c ON c.course_id = o.course_id GROUP BY o.staff_id, o.semester),
s AS (SELECT o.staff_id, o.semester, count(DISTINCT e.student_id) AS students
      FROM o JOIN course_selection e ON e.course_id = o.course_id AND e.semester = o.semester
      GROUP BY o.staff_id, o.semester)
SELECT h.staff_id, h.semester, h.offerings::BIGINT AS offerings, h.hours::BIGINT AS credit_hours,
       COALESCE(s.students, 0)::BIGINT AS students
FROM h LEFT JOIN s ON s.staff_id = h.staff_id AND s.semester = h.semester

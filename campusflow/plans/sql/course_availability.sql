WITH cohort AS (SELECT DISTINCT student_id FROM student WHERE dept_id = '01' AND status = 'active'),
cat AS (SELECT DISTINCT c.course_id, d.default_staff_id
        FROM course c LEFT JOIN (SELECT course_id, min(staff_id) AS default_staff_id
                                 FROM class_offering GROUP BY course_id) d
          ON d.course_id = c.course_id
        WHERE c.dept_id = '01'),
sel AS (SELECT DISTINCT student_id, course_id FROM course_selection WHERE semester = '2026-2027-2')
SELECT h.student_id, k.course_id,
       CASE WHEN s.student_id IS NOT NULL THEN 'selected'
            WHEN k.default_staff_id IS NULL THEN 'no_teacher' ELSE 'selectable' END AS status,
       k.default_staff_id
FROM cohort h CROSS JOIN cat k
LEFT JOIN sel s ON s.student_id = h.student_id AND s.course_id = k.course_id

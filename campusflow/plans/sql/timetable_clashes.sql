WITH enr AS (SELECT DISTINCT * FROM course_selection),
o AS (SELECT DISTINCT semester, course_id, staff_id, class_time FROM class_offering),
slots AS (SELECT e.student_id, e.semester, o.class_time,
                 list_sort(list(DISTINCT e.course_id)) AS courses
          FROM enr e JOIN o ON o.semester = e.semester AND o.course_id = e.course_id
                           AND o.staff_id = e.staff_id
          GROUP BY e.student_id, e.semester, o.class_time)
SELECT student_id, semester, class_time, len(courses)::BIGINT AS clashing_courses,
       array_to_string(courses, ',') AS course_ids
FROM slots WHERE len(courses) >= 2

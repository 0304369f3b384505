WITH sp AS (SELECT user_id, min(student_id) AS student_id, arg_min(name, student_id) AS name
            FROM student GROUP BY user_id),
tp AS (SELECT user_id, min(staff_id) AS staff_id, arg_min(name, staff_id) AS name
       FROM teacher GROUP BY user_id)
SELECT l.user_id, l.username, l.role,
       CASE l.role WHEN 'student' THEN COALESCE(sp.student_id, 'S' || l.user_id)
                   WHEN 'teacher' THEN COALESCE(tp.staff_id, 'T' || l.user_id)
                   WHEN 'admin' THEN CAST(l.user_id AS VARCHAR) END AS role_id,
       CASE l.role WHEN 'student' THEN COALESCE(sp.name, 'Student ' || l.user_id)
                   WHEN 'teacher' THEN COALESCE(tp.name, 'Teacher ' || l.user_id)
                   WHEN 'admin' THEN 'Administrator' END AS name
FROM login_info l LEFT JOIN sp ON sp.user_id = l.user_id LEFT JOIN tp ON tp.user_id = l.user_id

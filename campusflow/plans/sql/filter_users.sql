WITH sp AS (SELECT user_id, arg_min(name, student_id) AS name, arg_min(dept_id, student_id) AS dept_id
            FROM student GROUP BY user_id),
tp AS (SELECT user_id, arg_min(name, staff_id) AS name, arg_min(dept_id, staff_id) AS dept_id
       FROM teacher GROUP BY user_id),
u AS (SELECT l.user_id, l.username, l.role, COALESCE(sp.name, tp.name, 'Admin') AS name,
             COALESCE(sp.dept_id, tp.dept_id) AS dept_id
      FROM login_info l LEFT JOIN sp ON sp.user_id = l.user_id LEFT JOIN tp ON tp.user_id = l.user_id)
SELECT u.user_id, u.username, u.role, u.name, u.dept_id, d.dept_name
FROM u LEFT JOIN department d ON d.dept_id = u.dept_id

WITH attempts AS (
  SELECT DISTINCT seq, received_at, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_requests WHERE method = 'POST' AND path = '/api/login'),
named AS (
  SELECT seq, received_at, coalesce(json_type(body) = 'OBJECT', false) AS usable,
         CASE WHEN json_type(body) = 'OBJECT' THEN lower(body ->> '$.username') END AS name
  FROM attempts),
owners AS (SELECT lower(username) AS name, min(user_id) AS user_id FROM login_info GROUP BY 1),
s AS (SELECT user_id, min(student_id) AS id, arg_min(name, student_id) AS name FROM student GROUP BY 1),
t AS (SELECT user_id, min(staff_id) AS id, arg_min(name, staff_id) AS name FROM teacher GROUP BY 1)
SELECT n.seq, n.received_at,
       CASE WHEN NOT usable THEN 'bad_request' WHEN l.user_id IS NULL THEN 'unknown_user' ELSE 'found' END AS outcome,
       l.user_id, l.role,
       CASE l.role WHEN 'student' THEN coalesce(s.id, 'S' || l.user_id)
                   WHEN 'teacher' THEN coalesce(t.id, 'T' || l.user_id)
                   WHEN 'admin' THEN CAST(l.user_id AS VARCHAR) END AS role_id,
       CASE l.role WHEN 'student' THEN coalesce(s.name, 'Student ' || l.user_id)
                   WHEN 'teacher' THEN coalesce(t.name, 'Teacher ' || l.user_id)
                   WHEN 'admin' THEN 'Administrator' END AS name
FROM named n LEFT JOIN owners o USING (name) LEFT JOIN login_info l ON l.user_id = o.user_id
LEFT JOIN s ON s.user_id = l.user_id LEFT JOIN t ON t.user_id = l.user_id

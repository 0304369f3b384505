WITH enr AS (SELECT DISTINCT * FROM course_selection),
o AS (SELECT course_id, count(DISTINCT staff_id) AS teachers FROM class_offering
      WHERE semester = '2026-2027-2' GROUP BY course_id),
n AS (SELECT course_id, count(*) AS enrolled FROM enr WHERE semester = '2026-2027-2'
      GROUP BY course_id)
SELECT o.course_id, '2026-2027-2' AS semester, o.teachers::BIGINT AS teachers,
       COALESCE(n.enrolled, 0)::BIGINT AS enrolled,
       greatest(0, 50 - COALESCE(n.enrolled, 0))::BIGINT AS seats_left,
       COALESCE(n.enrolled, 0) > 50 AS over_capacity
FROM o LEFT JOIN n ON n.course_id = o.course_id

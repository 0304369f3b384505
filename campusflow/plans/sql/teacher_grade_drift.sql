WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1),
g AS (SELECT e.staff_id, e.course_id, e.semester, CAST(s.total_score * 100 AS BIGINT) AS cents
      FROM enr e JOIN sc s ON s.course_selection_id = e.id WHERE s.total_score IS NOT NULL),
own AS (SELECT staff_id, course_id, semester, count(*) AS n, sum(cents) AS c FROM g GROUP BY ALL),
allc AS (SELECT course_id, semester, count(*) AS n, sum(cents) AS c FROM g GROUP BY ALL),
m AS (SELECT o.staff_id, o.course_id, o.semester, o.n AS graded,
             CAST(CASE WHEN o.c >= 0 THEN (2 * o.c * 10000 + o.n) // (2 * o.n)
                       ELSE -((2 * (-o.c) * 10000 + o.n) // (2 * o.n)) END AS DECIMAL(18, 0))
               * 0.000001::DECIMAL(7, 6) AS teacher_mean,
             a.n AS course_graded,
             CAST(CASE WHEN a.c >= 0 THEN (2 * a.c * 10000 + a.n) // (2 * a.n)
                       ELSE -((2 * (-a.c) * 10000 + a.n) // (2 * a.n)) END AS DECIMAL(18, 0))
               * 0.000001::DECIMAL(7, 6) AS course_mean
      FROM own o JOIN allc a ON a.course_id = o.course_id AND a.semester = o.semester)
SELECT staff_id, course_id, semester, graded::BIGINT AS graded,
       CAST(teacher_mean AS DECIMAL(9, 6)) AS teacher_mean,
       course_graded::BIGINT AS course_graded, CAST(course_mean AS DECIMAL(9, 6)) AS course_mean,
       CAST(teacher_mean - course_mean AS DECIMAL(9, 6)) AS drift
FROM m

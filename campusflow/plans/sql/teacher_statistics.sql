WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1),
agg AS (SELECT e.course_id, e.semester, count(*) AS n,
               sum(CAST(COALESCE(s.usual_score, 0) * 100 AS BIGINT)) AS u,
               sum(CAST(COALESCE(s.final_score, 0) * 100 AS BIGINT)) AS f,
               sum(CAST(COALESCE(s.total_score, 0) * 100 AS BIGINT)) AS t,
               min(COALESCE(s.total_score, 0)) AS lo, max(COALESCE(s.total_score, 0)) AS hi
        FROM enr e LEFT JOIN sc s ON s.course_selection_id = e.id
        GROUP BY e.course_id, e.semester)
SELECT o.staff_id, o.course_id, c.course_name, o.semester,
       COALESCE(a.n, 0)::BIGINT AS student_count,
       CAST(COALESCE(CASE WHEN a.u >= 0 THEN (2 * a.u * 10000 + a.n) // (2 * a.n)
                          ELSE -((2 * (-a.u) * 10000 + a.n) // (2 * a.n)) END, 0)
            AS DECIMAL(18, 0)) * 0.000001::DECIMAL(7, 6) AS avg_usual_score,
       CAST(COALESCE(CASE WHEN a.f >= 0 THEN (2 * a.f * 10000 + a.n) // (2 * a.n)
                          ELSE -((2 * (-a.f) * 10000 + a.n) // (2 * a.n)) END, 0)
            AS DECIMAL(18, 0)) * 0.000001::DECIMAL(7, 6) AS avg_final_score,
       CAST(COALESCE(CASE WHEN a.t >= 0 THEN (2 * a.t * 10000 + a.n) // (2 * a.n)
                          ELSE -((2 * (-a.t) * 10000 + a.n) // (2 * a.n)) END, 0)
            AS DECIMAL(18, 0)) * 0.000001::DECIMAL(7, 6) AS avg_total_score,
       COALESCE(a.lo, 0)::DECIMAL(5, 2) AS min_score, COALESCE(a.hi, 0)::DECIMAL(5, 2) AS max_score
FROM class_offering o JOIN course c ON o.course_id = c.course_id
LEFT JOIN agg a ON a.course_id = o.course_id AND a.semester = o.semester

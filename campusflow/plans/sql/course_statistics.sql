WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1),
agg AS (SELECT e.course_id, count(*) AS n,
               sum(CAST(COALESCE(s.total_score, 0) * 100 AS BIGINT)) AS cents
        FROM enr e LEFT JOIN sc s ON s.course_selection_id = e.id GROUP BY e.course_id)
SELECT c.course_id, c.course_name, COALESCE(a.n, 0)::BIGINT AS student_count,
       CAST(COALESCE(CASE WHEN a.cents >= 0 THEN (2 * a.cents * 10000 + a.n) // (2 * a.n)
                          ELSE -((2 * (-a.cents) * 10000 + a.n) // (2 * a.n)) END, 0)
            AS DECIMAL(18, 0)) * 0.000001::DECIMAL(7, 6) AS avg_score
FROM course c LEFT JOIN agg a ON a.course_id = c.course_id

WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1),
agg AS (SELECT e.student_id, e.semester, count(*) AS course_count,
               sum(c.credit) AS total_credits,
               count(s.total_score) AS n,
               sum(CAST(s.total_score * 100 AS BIGINT)) AS cents,
               sum(CASE WHEN s.total_score >= 60 THEN c.credit ELSE 0 END) AS earned
        FROM enr e JOIN course c ON e.course_id = c.course_id
        LEFT JOIN sc s ON s.course_selection_id = e.id
        GROUP BY e.student_id, e.semester)
SELECT student_id, semester, course_count::BIGINT AS course_count,
       total_credits::BIGINT AS total_credits,
       CASE WHEN n > 0 THEN
         CAST(CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
                   ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS DECIMAL(18, 0))
         * 0.000001::DECIMAL(7, 6) END AS avg_score,
       earned::BIGINT AS earned_credits
FROM agg

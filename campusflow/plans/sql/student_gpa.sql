WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1),
pts AS (SELECT e.student_id, count(*) AS n,
               sum(CASE WHEN s.total_score >= 90 THEN 40 WHEN s.total_score >= 80 THEN 30
                        WHEN s.total_score >= 70 THEN 20 WHEN s.total_score >= 60 THEN 10
                        ELSE 0 END) AS tenths
        FROM enr e JOIN sc s ON s.course_selection_id = e.id GROUP BY e.student_id)
SELECT st.student_id,
       CAST(COALESCE((2 * p.tenths * 10000 + p.n) // (2 * p.n), 0) AS DECIMAL(18, 0))
         * 0.00001::DECIMAL(6, 5) AS gpa
FROM student st LEFT JOIN pts p ON p.student_id = st.student_id

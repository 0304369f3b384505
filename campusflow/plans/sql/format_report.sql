WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1),
rows AS (SELECT e.id, e.student_id, e.semester, e.course_id, s.usual_score, s.final_score,
                s.total_score
         FROM enr e LEFT JOIN sc s ON s.course_selection_id = e.id),
av AS (SELECT r.student_id, r.semester, count(r.total_score) AS n,
              sum(CAST(r.total_score * 100 AS BIGINT)) AS cents
       FROM rows r JOIN course c ON c.course_id = r.course_id
       GROUP BY r.student_id, r.semester)
SELECT r.id,
       COALESCE(CAST(r.usual_score AS VARCHAR), 'N/A') AS usual_text,
       COALESCE(CAST(r.final_score AS VARCHAR), 'N/A') AS final_text,
       COALESCE(CAST(r.total_score AS VARCHAR), 'N/A') AS total_text,
       COALESCE(CAST(CAST(CAST(CASE WHEN a.cents >= 0 THEN (2 * a.cents + a.n) // (2 * a.n)
                                    ELSE -((2 * (-a.cents) + a.n) // (2 * a.n)) END
                               AS DECIMAL(18, 0)) * 0.01::DECIMAL(3, 2) AS DECIMAL(5, 2)) AS VARCHAR),
                '0.00') AS avg_text
FROM rows r JOIN (SELECT DISTINCT student_id FROM student) st ON st.student_id = r.student_id
LEFT JOIN av a ON a.student_id = r.student_id AND a.semester = r.semester

WITH enr AS (SELECT DISTINCT id, student_id, course_id FROM course_selection
             WHERE semester = '2026-2027-1'
               AND id NOT IN (SELECT course_selection_id FROM score_record)),
d AS (SELECT id,
             (CASE WHEN regexp_matches(right(student_id, 1), '^[0-9]$')
                   THEN CAST(right(student_id, 1) AS INTEGER) ELSE 0 END)
           * (CASE WHEN regexp_matches(right(course_id, 1), '^[0-9]$')
                   THEN CAST(right(course_id, 1) AS INTEGER) ELSE 0 END) AS ab
      FROM enr),
s AS (SELECT id, CAST(70 + ab % 30 AS DECIMAL(5, 2)) AS usual_score,
             CAST(65 + ab % 35 AS DECIMAL(5, 2)) AS final_score FROM d)
SELECT id AS course_selection_id, usual_score, final_score,
       CAST(usual_score * 0.4 + final_score * 0.6 AS DECIMAL(5, 2)) AS total_score
FROM s

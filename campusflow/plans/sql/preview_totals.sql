WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1)
SELECT e.id,
       COALESCE(s.total_score,
                CAST(s.usual_score * 0.4 + s.final_score * 0.6 AS DECIMAL(5, 2))) AS preview_total
FROM enr e LEFT JOIN sc s ON s.course_selection_id = e.id

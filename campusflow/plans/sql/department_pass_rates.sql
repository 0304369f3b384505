WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1)
SELECT c.dept_id, e.semester, count(*)::BIGINT AS enrolments,
       count(s.total_score)::BIGINT AS graded,
       count(CASE WHEN s.total_score >= 60 THEN 1 END)::BIGINT AS passed,
       CASE WHEN count(s.total_score) > 0
            THEN count(CASE WHEN s.total_score >= 60 THEN 1 END) / count(s.total_score) END AS pass_rate
FROM enr e JOIN course c ON e.course_id = c.course_id
LEFT JOIN sc s ON s.course_selection_id = e.id
GROUP BY c.dept_id, e.semester

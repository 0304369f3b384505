WITH enr AS (SELECT DISTINCT * FROM course_selection),
sc AS (SELECT * FROM score_record
       QUALIFY row_number() OVER (PARTITION BY course_selection_id ORDER BY id DESC) = 1)
SELECT e.course_id, e.semester,
       count(CASE WHEN s.total_score >= 90 THEN 1 END)::BIGINT AS band_a,
       count(CASE WHEN s.total_score >= 80 AND s.total_score < 90 THEN 1 END)::BIGINT AS band_b,
       count(CASE WHEN s.total_score >= 70 AND s.total_score < 80 THEN 1 END)::BIGINT AS band_c,
       count(CASE WHEN s.total_score >= 60 AND s.total_score < 70 THEN 1 END)::BIGINT AS band_d,
       count(CASE WHEN s.total_score < 60 THEN 1 END)::BIGINT AS band_f,
       count(CASE WHEN s.total_score IS NULL THEN 1 END)::BIGINT AS ungraded
FROM enr e LEFT JOIN sc s ON s.course_selection_id = e.id
GROUP BY e.course_id, e.semester

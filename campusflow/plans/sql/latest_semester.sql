SELECT CAST(NULL AS VARCHAR) AS staff_id, max(semester_id) AS latest_semester FROM semester
UNION ALL
SELECT o.staff_id, max(CASE WHEN s.semester_id IS NOT NULL THEN o.semester END)
FROM class_offering o LEFT JOIN (SELECT DISTINCT semester_id FROM semester) s
  ON s.semester_id = o.semester
GROUP BY o.staff_id

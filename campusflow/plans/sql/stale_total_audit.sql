WITH r AS (SELECT DISTINCT id, course_selection_id, usual_score, final_score, total_score,
                  CAST(usual_score * 0.4 + final_score * 0.6 AS DECIMAL(5, 2)) AS expected_total
           FROM score_record)
SELECT *, CASE WHEN usual_score IS NOT NULL AND final_score IS NOT NULL THEN 'mismatch'
               ELSE 'stale' END AS issue
FROM r
WHERE (usual_score IS NOT NULL AND final_score IS NOT NULL
       AND (total_score IS NULL OR total_score <> expected_total))
   OR ((usual_score IS NULL OR final_score IS NULL) AND total_score IS NOT NULL)

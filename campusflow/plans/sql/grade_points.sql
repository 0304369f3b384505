SELECT DISTINCT id, total_score,
       CAST(CASE WHEN total_score >= 90 THEN 4.0 WHEN total_score >= 80 THEN 3.0
                 WHEN total_score >= 70 THEN 2.0 WHEN total_score >= 60 THEN 1.0 ELSE 0.0 END
            AS DECIMAL(2, 1)) AS points
FROM score_record

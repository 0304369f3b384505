SELECT DISTINCT semester_id AS semester FROM semester
WHERE semester_id NOT IN (SELECT semester FROM class_offering WHERE semester IS NOT NULL)

SELECT DISTINCT semester FROM class_offering ORDER BY semester DESC

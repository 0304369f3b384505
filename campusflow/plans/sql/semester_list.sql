SELECT semester_id AS semester, is_current, created_at FROM semester ORDER BY semester_id DESC

SELECT DISTINCT credit FROM course WHERE credit IS NOT NULL ORDER BY credit

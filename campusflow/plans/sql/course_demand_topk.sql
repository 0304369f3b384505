WITH r AS (SELECT DISTINCT seq, body FROM api_requests
           WHERE method = 'POST' AND path = '/api/course-selection'
             AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
p AS (SELECT DISTINCT body::JSON->>'course_id' AS course_id, body::JSON->>'student_id' AS student_id
      FROM r WHERE body::JSON->>'semester' = '2026-2027-2'),
c AS (SELECT course_id, count(*) AS requesters FROM p
      WHERE course_id IS NOT NULL AND student_id IS NOT NULL GROUP BY course_id)
SELECT CAST(row_number() OVER (ORDER BY requesters DESC, course_id) AS INTEGER) AS rank,
       course_id, requesters::BIGINT AS requesters
FROM c ORDER BY rank LIMIT 20

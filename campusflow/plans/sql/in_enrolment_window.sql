SELECT DISTINCT seq, received_at, method, path FROM api_requests
WHERE ((method = 'POST' AND path = '/api/course-selection')
       OR (method = 'DELETE' AND path = '/api/course-withdrawal'))
  AND received_at BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00'
                      AND TIMESTAMPTZ '2026-12-31 00:00:00+00'

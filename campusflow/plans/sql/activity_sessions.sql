WITH ev AS (SELECT DISTINCT log_id, user_id, COALESCE(action_time, received_at) AS ts
            FROM user_activity_log),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, log_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, log_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events
FROM s GROUP BY user_id, sid

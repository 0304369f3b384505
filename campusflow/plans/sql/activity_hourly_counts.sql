WITH ev AS (SELECT DISTINCT log_id, user_id, action, COALESCE(action_time, received_at) AS ts
            FROM user_activity_log)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, lower(trim(action)) AS action,
       count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM ev GROUP BY 1, 2

WITH r AS (SELECT DISTINCT request_id, user_id FROM incoming_sessions),
k AS (SELECT DISTINCT user_id FROM session_log)
SELECT request_id, user_id, EXISTS (SELECT 1 FROM k WHERE lower(k.user_id) = lower(r.user_id)) AS case_match
FROM r WHERE user_id NOT IN (SELECT user_id FROM k)

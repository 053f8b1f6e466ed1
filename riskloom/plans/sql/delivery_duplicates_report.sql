SELECT session_id, any_value(user_id) AS user_id, any_value(ingested_at) AS ingested_at, count(*) AS copies
FROM session_log GROUP BY session_id HAVING count(*) > 1

WITH s AS (SELECT DISTINCT * FROM session_log),
r AS (SELECT user_id,
        CASE WHEN date IS NULL THEN 'date'
             WHEN NOT coalesce(regexp_full_match(login_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) THEN 'login_time'
             WHEN NOT coalesce(regexp_full_match(logout_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) THEN 'logout_time'
             WHEN data_transferred_mb IS NULL OR data_transferred_mb < 0 THEN 'data_transferred_mb' END AS reason
      FROM s)
SELECT reason, count(*) AS sessions, count(DISTINCT user_id) AS users FROM r WHERE reason IS NOT NULL GROUP BY reason

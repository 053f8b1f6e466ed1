SELECT session_id, user_id, date, CAST(substr(login_time, 1, 2) AS INTEGER) AS login_hour,
       epoch_us(logout_ts - login_ts) / 60000000.0 AS duration_minutes
FROM {valid_sessions} v

SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date DESC, login_time DESC, session_id DESC) AS INTEGER) AS position,
         session_id, date, login_time, application_used, data_transferred_mb
  FROM {valid_sessions} v) x
WHERE position <= 15

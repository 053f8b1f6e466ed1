SELECT session_id, user_id, date, login_time, data_transferred_mb, application_used, is_anomaly
FROM {valid_sessions} v
WHERE usb_connected AND CAST(substr(login_time, 1, 2) AS INTEGER) IN (22, 23, 0, 1, 2, 3, 4)

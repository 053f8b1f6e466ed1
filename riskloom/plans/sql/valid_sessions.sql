-- Valid sessions: one per session_id; date present; HH:MM:SS times; MB present and not negative.
SELECT session_id, user_id, name, department, role, date, login_time, logout_time,
       CASE WHEN files_accessed IS NULL OR files_accessed IN ('', 'None') THEN NULL ELSE files_accessed END AS files_accessed,
       CASE WHEN file_sensitivity IS NULL OR file_sensitivity IN ('', 'None') THEN NULL ELSE file_sensitivity END AS file_sensitivity,
       data_transferred_mb, usb_connected, login_location, ip_address, application_used, is_anomaly, ingested_at,
       CAST(date AS TIMESTAMP) + CAST(login_time AS INTERVAL) AS login_ts,
       CAST(date AS TIMESTAMP) + CAST(logout_time AS INTERVAL)
         + CASE WHEN logout_time < login_time THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS logout_ts
FROM (SELECT DISTINCT * FROM session_log)
WHERE date IS NOT NULL
  AND regexp_full_match(login_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(logout_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND data_transferred_mb IS NOT NULL AND data_transferred_mb >= 0

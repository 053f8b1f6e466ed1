SELECT department, date, sum(data_transferred_mb) AS total_mb, count(*) AS sessions,
       count(*) FILTER (WHERE usb_connected) AS usb_sessions, count(DISTINCT user_id) AS users
FROM {valid_sessions} v GROUP BY department, date

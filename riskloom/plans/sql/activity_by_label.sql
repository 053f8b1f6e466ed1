WITH v AS ({valid_sessions})
SELECT is_anomaly, false AS is_total, count(*) AS sessions, avg(data_transferred_mb) AS mean_mb,
       count(*) FILTER (WHERE usb_connected) AS usb_sessions
FROM v WHERE is_anomaly IS NOT NULL GROUP BY is_anomaly
UNION ALL
SELECT NULL, true, count(*), avg(data_transferred_mb), count(*) FILTER (WHERE usb_connected) FROM v

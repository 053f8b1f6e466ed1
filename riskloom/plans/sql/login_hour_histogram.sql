SELECT CAST(substr(login_time, 1, 2) AS INTEGER) AS login_hour, is_anomaly, count(*) AS sessions
FROM {valid_sessions} v WHERE is_anomaly IS NOT NULL GROUP BY ALL

WITH s AS (SELECT DISTINCT session_id, is_anomaly FROM session_log)
SELECT s.session_id IS NOT NULL AS matched, s.is_anomaly, count(*) AS alerts, count(DISTINCT a.session_id) AS sessions
FROM alert_history a LEFT JOIN s ON a.session_id = s.session_id
WHERE a.session_id IS NOT NULL
GROUP BY ALL

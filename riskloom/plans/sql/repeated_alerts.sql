SELECT user_id, date, session_id, risk_score, files_accessed, count(*) AS copies,
       min(alert_timestamp) AS first_alert, max(alert_timestamp) AS last_alert
FROM alert_history
GROUP BY user_id, name, department, role, date, risk_score, risk_level, application_used, files_accessed,
         login_hour_dev, data_zscore, files_outside_pct, session_id
HAVING count(*) >= 2

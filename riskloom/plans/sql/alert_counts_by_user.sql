SELECT user_id, count(*) AS alerts, count(DISTINCT date) AS alerted_days,
       count(*) FILTER (WHERE risk_score IS NULL) AS null_scores, max(alert_timestamp) AS last_alert
FROM alert_history GROUP BY user_id

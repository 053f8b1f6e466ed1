SELECT (SELECT count(*) FROM {user_directory} d) AS directory_entries, (SELECT count(*) FROM alert_history) AS alerts

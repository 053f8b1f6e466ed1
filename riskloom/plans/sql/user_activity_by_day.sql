SELECT d.user_id, d.date, any_value(d.risk_score) AS risk_score, any_value(d.risk_level) AS risk_level,
       list({'login_time': s.login_time, 'session_id': s.session_id, 'logout_time': s.logout_time,
             'files_accessed': s.files_accessed, 'data_transferred_mb': s.data_transferred_mb,
             'application_used': s.application_used} ORDER BY s.login_time, s.session_id) AS sessions
FROM {score_feature_days_autoencoder} d JOIN {valid_sessions} s USING (user_id, date)
GROUP BY d.user_id, d.date

SELECT * FROM alert_history ORDER BY alert_timestamp DESC, session_id DESC NULLS LAST

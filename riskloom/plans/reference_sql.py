"""Which reference statement states the result of which job."""

REFERENCE_SQL = {
    "clean_session_log": "valid_sessions",
    "file_owner_catalog": "file_owner_catalog",
    "daily_profile": "daily_profile",
    "build_feature_table": "feature_table",
    "build_feature_table_calendar": "feature_table_calendar",
    "top_transfer_zscore_days": "top_transfer_zscore_days",
    "session_label_summary": "session_label_summary",
    "day_label_summary": "day_label_summary",
    "feature_means_by_label": "feature_means_by_label",
    "anomaly_rate_by_department": "anomaly_rate_by_department",
    "anomaly_breakdown_by_application": "anomaly_breakdown_by_application",
    "anomaly_breakdown_by_department": "anomaly_breakdown_by_department",
    "activity_by_label": "activity_by_label",
    "session_durations": "session_durations",
    "describe_sessions": "describe_sessions",
    "transfer_histogram": "transfer_histogram",
    "transfer_box_stats": "transfer_box_stats",
    "login_hour_histogram": "login_hour_histogram",
    "correlation_matrix": "correlation_matrix",
    "outside_access_matrix": "outside_access_matrix",
    "confidential_access_by_department": "confidential_access_by_department",
    "sensitivity_mismatch_sessions": "sensitivity_mismatch_sessions",
    "new_location_days": "new_location_days",
    "night_usb_sessions": "night_usb_sessions",
    "user_attribute_changes": "user_attribute_changes",
    "delivery_duplicates_report": "delivery_duplicates_report",
    "session_quarantine_report": "session_quarantine_report",
    "busiest_user_days": "busiest_user_days",
    "department_daily_transfer": "department_daily_transfer",
    "transfer_baseline": "transfer_baseline",
    "user_directory": "user_directory",
    "search_users": "search_users",
    "dashboard_counts": "dashboard_counts",
    "alert_feed": "alert_feed",
    "alert_counts_by_user": "alert_counts_by_user",
    "repeated_alerts": "repeated_alerts",
    "alert_label_agreement": "alert_label_agreement",
    "unknown_user_requests": "unknown_user_requests",
    "recent_sessions": "recent_sessions",
    "frame_disagreement_days": "frame_disagreement_days",
    "stratified_split": "stratified_split",
    "split_contamination": "split_contamination",
    "standardize_features": "standardize_features",
    "score_feature_days_autoencoder": "score_feature_days_autoencoder",
    "daily_tier_counts": "daily_tier_counts",
    "department_risk_overview": "department_risk_overview",
    "weekly_user_max_risk": "weekly_user_max_risk",
    "user_activity_by_day": "user_activity_by_day",
    "user_risk_timeline": "user_risk_timeline",
    "department_peer_zscore": "department_peer_zscore",
    "concurrent_location_sessions": "concurrent_location_sessions",
    "monthly_feature_drift": "monthly_feature_drift",
    "slow_leak_periods": "slow_leak_periods",
}

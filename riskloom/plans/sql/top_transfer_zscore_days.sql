SELECT CAST(row_number() OVER (ORDER BY data_transfer_zscore DESC, user_id, date) AS INTEGER) AS rank,
       user_id, date, data_transfer_zscore, login_hour_deviation, files_outside_role_pct,
       usb_freq_7day, distinct_locations_7day, is_anomaly
FROM {feature_table} f
WHERE data_transfer_zscore IS NOT NULL
ORDER BY data_transfer_zscore DESC, user_id, date
LIMIT 20

WITH d AS ({daily_profile}),
w AS (
  SELECT d.*,
    avg(earliest_login_hour) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mh,
    avg(daily_data_transfer) OVER (PARTITION BY user_id) AS mu,
    stddev_samp(daily_data_transfer) OVER (PARTITION BY user_id) AS sd,
    sum(daily_usb_count) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS usb7,
    list(locations) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS loc7
  FROM d
)
SELECT user_id, name, department, role, date,
       least(abs(earliest_login_hour - mh), 24 - abs(earliest_login_hour - mh)) AS login_hour_deviation,
       (daily_data_transfer - mu) / (sd + 0.00001) AS data_transfer_zscore,
       is_weekend_access,
       CASE WHEN total_file_accesses = 0 THEN 0.0 ELSE outside_file_accesses / total_file_accesses END AS files_outside_role_pct,
       CAST(usb7 AS BIGINT) AS usb_freq_7day,
       CAST(len(list_distinct(flatten(loc7))) AS INTEGER) AS distinct_locations_7day,
       is_anomaly
FROM w

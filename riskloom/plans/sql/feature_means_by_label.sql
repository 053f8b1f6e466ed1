WITH f AS (SELECT * FROM {feature_table} x WHERE is_anomaly IS NOT NULL),
l AS (
  SELECT 'login_hour_deviation' AS feature, is_anomaly, login_hour_deviation AS v FROM f
  UNION ALL SELECT 'data_transfer_zscore', is_anomaly, data_transfer_zscore FROM f
  UNION ALL SELECT 'files_outside_role_pct', is_anomaly, files_outside_role_pct FROM f
  UNION ALL SELECT 'usb_freq_7day', is_anomaly, usb_freq_7day FROM f
  UNION ALL SELECT 'distinct_locations_7day', is_anomaly, distinct_locations_7day FROM f
)
SELECT feature, round(avg(v) FILTER (WHERE is_anomaly = 0), 3) AS mean_normal,
       round(avg(v) FILTER (WHERE is_anomaly = 1), 3) AS mean_anomalous
FROM l GROUP BY feature

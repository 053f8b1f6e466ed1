WITH t AS (SELECT f.* FROM {feature_table} f JOIN {stratified_split} s USING (user_id, date) WHERE s.split = 'train'),
l AS (SELECT 0 AS position, 'login_hour_deviation' AS feature, login_hour_deviation AS v FROM t
      UNION ALL SELECT 1, 'data_transfer_zscore', data_transfer_zscore FROM t
      UNION ALL SELECT 2, 'is_weekend_access', is_weekend_access FROM t
      UNION ALL SELECT 3, 'files_outside_role_pct', files_outside_role_pct FROM t
      UNION ALL SELECT 4, 'usb_freq_7day', usb_freq_7day FROM t
      UNION ALL SELECT 5, 'distinct_locations_7day', distinct_locations_7day FROM t)
SELECT position, feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM l GROUP BY position, feature

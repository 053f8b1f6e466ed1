WITH u AS (SELECT user_id, date, is_anomaly,
                  md5('42|' || user_id || '|' || strftime(date, '%Y-%m-%d')) AS k
           FROM {feature_table} f
           WHERE is_anomaly IS NOT NULL AND login_hour_deviation IS NOT NULL AND data_transfer_zscore IS NOT NULL
             AND is_weekend_access IS NOT NULL AND files_outside_role_pct IS NOT NULL
             AND usb_freq_7day IS NOT NULL AND distinct_locations_7day IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY is_anomaly ORDER BY k) AS rn,
             count(*) OVER (PARTITION BY is_anomaly) AS n FROM u)
SELECT user_id, date, is_anomaly, CASE WHEN rn <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split
FROM r

WITH p AS MATERIALIZED (SELECT user_id, date, department, daily_data_transfer FROM {daily_profile} x),
     u AS (SELECT DISTINCT department, user_id FROM p),
     o AS (SELECT u.department, u.user_id, count(p.user_id) AS peer_days, avg(p.daily_data_transfer) AS peer_mean_mb,
                  stddev_samp(p.daily_data_transfer) AS peer_sd_mb
           FROM u LEFT JOIN p ON p.department = u.department AND p.user_id <> u.user_id
           GROUP BY u.department, u.user_id)
SELECT p.user_id, p.date, p.department, p.daily_data_transfer, peer_days, peer_mean_mb, peer_sd_mb,
       (p.daily_data_transfer - peer_mean_mb) / (peer_sd_mb + 0.00001) AS peer_zscore
FROM p JOIN o ON o.department = p.department AND o.user_id = p.user_id

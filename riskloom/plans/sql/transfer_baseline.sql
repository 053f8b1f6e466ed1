SELECT user_id, count(*) AS active_days, avg(daily_data_transfer) AS mean_daily_mb,
       stddev_samp(daily_data_transfer) AS sd_daily_mb
FROM {daily_profile} p GROUP BY user_id

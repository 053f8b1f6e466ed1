WITH d AS ({session_durations}),
l AS (SELECT 'login_hour' AS metric, CAST(login_hour AS DOUBLE) AS v FROM d
      UNION ALL SELECT 'duration_minutes', duration_minutes FROM d)
SELECT metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY metric

WITH v AS (SELECT is_anomaly, data_transferred_mb AS mb FROM {valid_sessions} x WHERE is_anomaly IS NOT NULL),
q AS (SELECT is_anomaly, quantile_cont(mb, 0.25) AS q1, quantile_cont(mb, 0.5) AS median,
             quantile_cont(mb, 0.75) AS q3 FROM v GROUP BY is_anomaly),
w AS (SELECT q.is_anomaly, q1, median, q3,
             min(mb) FILTER (WHERE mb >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(mb) FILTER (WHERE mb <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM v JOIN q USING (is_anomaly) GROUP BY q.is_anomaly, q1, median, q3)
SELECT w.is_anomaly, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE mb < lower_whisker OR mb > upper_whisker) AS outliers
FROM v JOIN w USING (is_anomaly)
GROUP BY w.is_anomaly, q1, median, q3, lower_whisker, upper_whisker

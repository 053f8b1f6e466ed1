WITH v AS (SELECT is_anomaly, log10(data_transferred_mb) AS v FROM {valid_sessions} x
           WHERE is_anomaly IS NOT NULL AND data_transferred_mb > 0),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT is_anomaly, lo, (hi - lo) / 50 AS w,
             CASE WHEN hi = lo THEN 1 ELSE CAST(least(floor(50 * (v - lo) / (hi - lo)) + 1, 50) AS INTEGER) END AS bin
      FROM v, r)
SELECT is_anomaly, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS sessions
FROM b GROUP BY is_anomaly, bin, lo, w

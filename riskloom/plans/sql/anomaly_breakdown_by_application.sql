SELECT application_used, count(*) AS anomalous, count(*) / sum(count(*)) OVER () AS share
FROM {valid_sessions} v WHERE is_anomaly = 1 GROUP BY application_used

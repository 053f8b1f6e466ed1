SELECT count(*) AS sessions, count(*) FILTER (WHERE is_anomaly = 0) AS normal,
       count(*) FILTER (WHERE is_anomaly = 1) AS anomalous, count(*) FILTER (WHERE is_anomaly IS NULL) AS unlabelled,
       (count(*) FILTER (WHERE is_anomaly = 0)) / count(*) AS normal_share,
       (count(*) FILTER (WHERE is_anomaly = 1)) / count(*) AS anomalous_share
FROM {valid_sessions} v

SELECT count(*) AS days, count(*) FILTER (WHERE is_anomaly = 0) AS normal,
       count(*) FILTER (WHERE is_anomaly = 1) AS anomalous,
       CASE WHEN count(is_anomaly) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_anomaly = 1)) / count(is_anomaly) END AS anomalous_share
FROM {feature_table} f

SELECT split, count(*) AS rows, count(*) FILTER (WHERE is_anomaly = 1) AS anomalous,
       (count(*) FILTER (WHERE is_anomaly = 1)) / count(*) AS anomaly_rate
FROM {stratified_split} s GROUP BY split

WITH v AS (SELECT * FROM {valid_sessions} x WHERE is_anomaly IS NOT NULL)
SELECT department, false AS is_total, count(*) AS sessions, 100.0 * avg(is_anomaly) AS anomaly_rate_pct FROM v GROUP BY department
UNION ALL
SELECT NULL, true, count(*), 100.0 * avg(is_anomaly) FROM v

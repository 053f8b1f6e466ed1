WITH v AS MATERIALIZED (SELECT * FROM {valid_sessions} x)
SELECT a.session_id, a.user_id, a.login_ts, a.logout_ts, a.login_location, count(*) AS conflicts, a.is_anomaly
FROM v a JOIN v b ON b.user_id = a.user_id AND b.login_location <> a.login_location
                 AND a.login_ts < b.logout_ts AND b.login_ts < a.logout_ts
GROUP BY ALL

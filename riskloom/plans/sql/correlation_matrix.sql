WITH d AS ({session_durations}),
s AS (SELECT v.session_id, v.data_transferred_mb, CAST(v.usb_connected AS DOUBLE) AS usb,
             CAST(v.is_anomaly AS DOUBLE) AS is_anomaly, CAST(d.login_hour AS DOUBLE) AS login_hour,
             d.duration_minutes
      FROM {valid_sessions} v JOIN d USING (session_id)),
l AS (UNPIVOT s ON data_transferred_mb, usb, is_anomaly, login_hour, duration_minutes INTO NAME k VALUE v),
p AS (SELECT a.k AS var_a, b.k AS var_b, a.v AS x, b.v AS y FROM l a JOIN l b USING (session_id))
SELECT var_a, var_b,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN CASE WHEN var_a = var_b THEN 1.0 ELSE corr(x, y) END END AS corr
FROM p GROUP BY var_a, var_b

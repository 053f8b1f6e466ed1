WITH f AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, unnest([
               {'feature': 'login_hour_deviation', 'v': round(login_hour_deviation, 6)},
               {'feature': 'data_transfer_zscore', 'v': round(data_transfer_zscore, 6)},
               {'feature': 'is_weekend_access', 'v': is_weekend_access},
               {'feature': 'files_outside_role_pct', 'v': round(files_outside_role_pct, 6)},
               {'feature': 'usb_freq_7day', 'v': usb_freq_7day},
               {'feature': 'distinct_locations_7day', 'v': distinct_locations_7day}], recursive := true)
           FROM {feature_table} x),
     l AS MATERIALIZED (SELECT * FROM f),
     n AS (SELECT month, feature, count(v) AS days, avg(v) AS mean_value FROM l GROUP BY month, feature),
     b AS (SELECT * FROM l WHERE month = (SELECT min(month) FROM l) AND v IS NOT NULL),
     points AS (SELECT DISTINCT feature, v FROM l WHERE v IS NOT NULL),
     upto AS (SELECT m.month, p.feature, p.v, sum(coalesce(c.k, 0)) OVER (PARTITION BY m.month, p.feature ORDER BY p.v) AS k
              FROM points p CROSS JOIN (SELECT DISTINCT month FROM l) m
              LEFT JOIN (SELECT month, feature, v, count(*) AS k FROM l GROUP BY ALL) c
                     ON c.month = m.month AND c.feature = p.feature AND c.v = p.v),
     shares AS (SELECT u.*, k / nullif(days, 0) AS share FROM upto u JOIN n USING (month, feature)),
     d AS (SELECT s.month, s.feature, max(abs(s.share - z.share)) AS distance
           FROM shares s JOIN shares z ON z.feature = s.feature AND z.v = s.v AND z.month = (SELECT min(month) FROM l)
           GROUP BY s.month, s.feature)
SELECT month, feature, days, mean_value, distance
FROM n LEFT JOIN d USING (month, feature) WHERE month > (SELECT min(month) FROM l)

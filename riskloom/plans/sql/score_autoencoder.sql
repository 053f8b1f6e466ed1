-- Autoencoder bundle 1 applied to every feature day: scale, four dense layers, mean squared error,
-- calibrated risk clamped to [0, 100], tier from the unrounded risk, risk rounded to 2 places.
WITH b AS (SELECT * FROM detector_bundle WHERE bundle_id = 1),
l1 AS (SELECT * FROM ae_layers WHERE bundle_id = 1 AND layer = 1),
l2 AS (SELECT * FROM ae_layers WHERE bundle_id = 1 AND layer = 2),
l3 AS (SELECT * FROM ae_layers WHERE bundle_id = 1 AND layer = 3),
l4 AS (SELECT * FROM ae_layers WHERE bundle_id = 1 AND layer = 4),
f AS (SELECT * FROM {feature_table} ft),
x AS (SELECT f.user_id, f.date, f.department,
             [(login_hour_deviation - b.scaler_mean[1]) / b.scaler_scale[1],
              (data_transfer_zscore - b.scaler_mean[2]) / b.scaler_scale[2],
              (is_weekend_access - b.scaler_mean[3]) / b.scaler_scale[3],
              (files_outside_role_pct - b.scaler_mean[4]) / b.scaler_scale[4],
              (usb_freq_7day - b.scaler_mean[5]) / b.scaler_scale[5],
              (distinct_locations_7day - b.scaler_mean[6]) / b.scaler_scale[6]] AS x0,
             (login_hour_deviation IS NULL OR data_transfer_zscore IS NULL OR is_weekend_access IS NULL
              OR files_outside_role_pct IS NULL OR usb_freq_7day IS NULL OR distinct_locations_7day IS NULL) AS has_null
      FROM f, b),
h1 AS (SELECT x.*, list_transform(range(l1.n_out), lambda o: CASE WHEN l1.activation = 'relu'
         THEN greatest(l1.bias[o + 1] + list_sum(list_transform(range(l1.n_in), lambda i: l1.weights[o * l1.n_in + i + 1] * x0[i + 1])), 0)
         ELSE l1.bias[o + 1] + list_sum(list_transform(range(l1.n_in), lambda i: l1.weights[o * l1.n_in + i + 1] * x0[i + 1])) END) AS h
       FROM x, l1),
h2 AS (SELECT h1.* EXCLUDE (h), list_transform(range(l2.n_out), lambda o: CASE WHEN l2.activation = 'relu'
         THEN greatest(l2.bias[o + 1] + list_sum(list_transform(range(l2.n_in), lambda i: l2.weights[o * l2.n_in + i + 1] * h[i + 1])), 0)
         ELSE l2.bias[o + 1] + list_sum(list_transform(range(l2.n_in), lambda i: l2.weights[o * l2.n_in + i + 1] * h[i + 1])) END) AS h
       FROM h1, l2),
h3 AS (SELECT h2.* EXCLUDE (h), list_transform(range(l3.n_out), lambda o: CASE WHEN l3.activation = 'relu'
         THEN greatest(l3.bias[o + 1] + list_sum(list_transform(range(l3.n_in), lambda i: l3.weights[o * l3.n_in + i + 1] * h[i + 1])), 0)
         ELSE l3.bias[o + 1] + list_sum(list_transform(range(l3.n_in), lambda i: l3.weights[o * l3.n_in + i + 1] * h[i + 1])) END) AS h
       FROM h2, l3),
h4 AS (SELECT h3.* EXCLUDE (h), list_transform(range(l4.n_out), lambda o: CASE WHEN l4.activation = 'relu'
         THEN greatest(l4.bias[o + 1] + list_sum(list_transform(range(l4.n_in), lambda i: l4.weights[o * l4.n_in + i + 1] * h[i + 1])), 0)
         ELSE l4.bias[o + 1] + list_sum(list_transform(range(l4.n_in), lambda i: l4.weights[o * l4.n_in + i + 1] * h[i + 1])) END) AS h
       FROM h3, l4),
r AS (SELECT h4.user_id, h4.date, h4.department,
             CASE WHEN has_null THEN NULL ELSE list_sum(list_transform(range(6), lambda i: (h[i + 1] - x0[i + 1]) ^ 2)) / 6 END AS raw_score
      FROM h4),
k AS (SELECT r.*, CASE WHEN raw_score IS NULL THEN NULL
                      ELSE least(greatest(100 * (raw_score - b.calib_lo) / (b.calib_hi - b.calib_lo), 0), 100) END AS risk
      FROM r, b)
SELECT user_id, date, department, raw_score, round(risk, 2) AS risk_score,
       CASE WHEN risk IS NULL THEN 'High' WHEN risk < 40 THEN 'Low' WHEN risk <= 70 THEN 'Medium' ELSE 'High' END AS risk_level
FROM k

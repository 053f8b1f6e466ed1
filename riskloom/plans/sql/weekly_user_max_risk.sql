SELECT user_id, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start, max(risk_score) AS max_risk,
       count(*) AS days, count(*) FILTER (WHERE risk_level = 'High') AS high_days
FROM {score_autoencoder} s GROUP BY ALL

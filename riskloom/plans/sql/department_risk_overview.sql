SELECT department, count(*) AS days, count(*) FILTER (WHERE risk_level = 'High') AS high_days,
       avg(risk_score) AS mean_risk, max(risk_score) AS max_risk,
       count(DISTINCT user_id) FILTER (WHERE risk_level = 'High') AS users_with_high
FROM {score_autoencoder} s GROUP BY department

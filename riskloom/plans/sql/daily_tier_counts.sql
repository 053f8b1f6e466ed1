SELECT date, count(*) FILTER (WHERE risk_level = 'Low') AS low, count(*) FILTER (WHERE risk_level = 'Medium') AS medium,
       count(*) FILTER (WHERE risk_level = 'High') AS high, count(*) FILTER (WHERE risk_score IS NULL) AS null_scores
FROM {score_autoencoder} s GROUP BY date

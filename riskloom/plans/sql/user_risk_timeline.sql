WITH s AS (SELECT *, row_number() OVER w AS position, lag(risk_level) OVER w AS previous_level
           FROM {score_feature_days_autoencoder} x WINDOW w AS (PARTITION BY user_id ORDER BY date)),
     h AS (SELECT *, list_position(['Low', 'Medium', 'High'], risk_level)
                     - list_position(['Low', 'Medium', 'High'], previous_level) AS step FROM s)
SELECT user_id, date, CAST(position AS INTEGER) AS position, risk_score, risk_level, previous_level,
       CASE WHEN step > 0 THEN 'up' WHEN step < 0 THEN 'down' END AS tier_change
FROM h

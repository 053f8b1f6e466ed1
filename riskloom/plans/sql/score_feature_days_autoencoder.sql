SELECT user_id, date, raw_score, risk_score, risk_level FROM {score_autoencoder} s

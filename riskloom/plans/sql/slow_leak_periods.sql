WITH scored AS ({score_feature_days_autoencoder}), days AS (
  SELECT user_id, date, daily_data_transfer AS mb, coalesce(risk_level = 'High', false) AS high,
         row_number() OVER (PARTITION BY user_id ORDER BY date) AS place
  FROM ({daily_profile}) JOIN scored USING (user_id, date)),
quiet AS (SELECT *, avg(mb) OVER (PARTITION BY user_id) AS habit_mb FROM days WHERE NOT high),
periods AS (
  SELECT a.user_id, a.date AS first_date, b.date AS last_date, count(*) AS days, any_value(a.habit_mb) AS habit_mb,
         sum(d.mb) AS moved_mb, sum(CAST(round(d.mb - d.habit_mb, 6) AS DECIMAL(28, 6))) AS excess_mb
  FROM quiet a JOIN quiet b ON a.user_id = b.user_id AND a.date <= b.date
  JOIN quiet d ON d.user_id = a.user_id AND d.date BETWEEN a.date AND b.date
  GROUP BY a.user_id, a.date, b.date, a.place, b.place HAVING count(*) = b.place - a.place + 1)
SELECT user_id, first_date, last_date, days, habit_mb, moved_mb, CAST(excess_mb AS DOUBLE) AS excess_mb FROM periods
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY excess_mb DESC, first_date, last_date) = 1

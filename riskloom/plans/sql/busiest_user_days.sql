WITH d AS (SELECT user_id, date, count(*) AS sessions, sum(data_transferred_mb) AS total_mb,
                  count(DISTINCT login_location) AS locations
           FROM {valid_sessions} v GROUP BY user_id, date)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, user_id, date) AS INTEGER) AS rank,
       user_id, date, sessions, total_mb, locations
FROM d ORDER BY sessions DESC, user_id, date LIMIT 20

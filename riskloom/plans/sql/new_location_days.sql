WITH p AS ({daily_profile}),
l AS (SELECT user_id, date, unnest(locations) AS loc FROM p),
firsts AS (SELECT user_id, loc, min(date) AS d FROM l GROUP BY user_id, loc),
u AS (SELECT user_id, min(date) AS first_day FROM p GROUP BY user_id)
SELECT f.user_id, f.d AS date, list_sort(list(f.loc)) AS new_locations, any_value(p.is_anomaly) AS is_anomaly
FROM firsts f JOIN u USING (user_id) JOIN p ON p.user_id = f.user_id AND p.date = f.d
WHERE f.d > u.first_day
GROUP BY f.user_id, f.d

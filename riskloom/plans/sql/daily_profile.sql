WITH v AS ({valid_sessions}), cat AS ({file_owner_catalog}),
s AS (
  SELECT v.*, cat.owner_department,
         (cat.owner_department IS NOT NULL AND cat.owner_department <> v.department) AS outside
  FROM v LEFT JOIN cat ON v.files_accessed = cat.file_name
)
SELECT user_id, date,
       arg_min(name, session_id) AS name, arg_min(department, session_id) AS department,
       arg_min(role, session_id) AS role,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend_access,
       sum(data_transferred_mb) AS daily_data_transfer,
       CAST(count(*) FILTER (WHERE usb_connected) AS BIGINT) AS daily_usb_count,
       CAST(count(files_accessed) AS BIGINT) AS total_file_accesses,
       CAST(count(*) FILTER (WHERE outside) AS BIGINT) AS outside_file_accesses,
       min(CAST(substr(login_time, 1, 2) AS INTEGER)) AS earliest_login_hour,
       list_sort(list_distinct(list(login_location))) AS locations,
       max(is_anomaly) AS is_anomaly
FROM s GROUP BY user_id, date

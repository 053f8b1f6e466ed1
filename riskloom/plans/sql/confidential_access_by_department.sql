SELECT v.department, c.owner_department, count(*) AS sessions, count(DISTINCT v.user_id) AS users,
       count(*) FILTER (WHERE v.is_anomaly = 1) AS anomalous
FROM {valid_sessions} v JOIN {file_owner_catalog} c ON v.files_accessed = c.file_name
WHERE c.sensitivity = 'confidential'
GROUP BY v.department, c.owner_department

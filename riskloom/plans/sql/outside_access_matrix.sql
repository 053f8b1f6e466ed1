SELECT v.department, c.owner_department, count(*) AS sessions, count(DISTINCT v.user_id) AS users
FROM {valid_sessions} v JOIN {file_owner_catalog} c ON v.files_accessed = c.file_name
GROUP BY v.department, c.owner_department

SELECT v.session_id, v.user_id, v.files_accessed, v.file_sensitivity AS recorded, c.sensitivity AS catalogued
FROM {valid_sessions} v JOIN {file_owner_catalog} c ON v.files_accessed = c.file_name
WHERE v.file_sensitivity IS DISTINCT FROM c.sensitivity

WITH v AS (SELECT user_id, session_id, date, name, department, role,
                  lag(name) OVER w AS old_name, lag(department) OVER w AS old_department,
                  lag(role) OVER w AS old_role, row_number() OVER w AS rn
           FROM {valid_sessions} x WINDOW w AS (PARTITION BY user_id ORDER BY session_id))
SELECT user_id, session_id, date, old_name, name AS new_name, old_department, department AS new_department,
       old_role, role AS new_role
FROM v
WHERE rn > 1 AND (name IS DISTINCT FROM old_name OR department IS DISTINCT FROM old_department
                  OR role IS DISTINCT FROM old_role)

WITH r AS (SELECT DISTINCT * FROM incoming_sessions),
c AS (SELECT request_id,
        CASE WHEN user_id IS NULL OR name IS NULL OR department IS NULL OR role IS NULL OR date IS NULL
                  OR login_time IS NULL OR logout_time IS NULL OR files_accessed IS NULL OR file_sensitivity IS NULL
                  OR data_transferred_mb IS NULL OR usb_connected IS NULL OR login_location IS NULL
                  OR ip_address IS NULL OR application_used IS NULL THEN 'missing_field'
             WHEN NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date) THEN 'date'
             WHEN NOT regexp_full_match(login_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'login_time'
             WHEN NOT regexp_full_match(logout_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'logout_time'
             WHEN NOT (regexp_full_match(trim(data_transferred_mb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND TRY_CAST(trim(data_transferred_mb) AS DOUBLE) >= 0) THEN 'data_transferred_mb'
             WHEN lower(trim(usb_connected)) NOT IN ('true', 'false', '1', '0', 'yes', 'no') THEN 'usb_connected'
        END AS reject_reason
      FROM r)
SELECT request_id, reject_reason IS NULL AS is_valid, reject_reason FROM c

SELECT file_name, arg_max(owner_department, listing_no) AS owner_department,
       arg_max(sensitivity, listing_no) AS sensitivity
FROM file_listing GROUP BY file_name

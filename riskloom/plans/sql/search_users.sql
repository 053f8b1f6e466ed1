SELECT * FROM {user_directory} d
WHERE contains(lower(user_id), 'lin') OR contains(lower(name), 'lin') OR contains(lower(department), 'lin')

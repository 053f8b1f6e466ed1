SELECT DISTINCT user_id, name, department, role FROM {feature_table} f

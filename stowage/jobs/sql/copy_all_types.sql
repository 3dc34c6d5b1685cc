SELECT * FROM all_types

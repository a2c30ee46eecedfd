SELECT * EXCLUDE (file_path, complete) FROM loaded_rows

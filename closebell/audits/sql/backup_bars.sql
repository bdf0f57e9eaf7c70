-- The readable bars of every backup file.
WITH csv_files AS (SELECT backup_save_path AS file_id, content FROM backup_files)
SELECT file_id AS backup_save_path, * EXCLUDE (file_id) FROM $file_bars

-- The bars in the content of each row of the relation csv_files, with that row's file_id.
SELECT * EXCLUDE (trade_day) FROM $file_bars_with_days

WITH csv_files AS (SELECT path AS file_id, content FROM archive_batches)
SELECT split_part(ticker_full, '.', 1) AS ticker, ticker_full, bar.* EXCLUDE (file_id), start_date, end_date, saved_at
FROM $file_bars AS bar
JOIN archive_batches ON path = file_id

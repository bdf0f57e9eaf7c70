WITH paired AS (
    SELECT logged.ticker_full, backup_save_path, saved.date AS saved_date, live.date AS live_date,
           saved.close AS saved_close, live.close AS live_close,
           if(saved.close > 0 AND live.close > 0, live.close / saved.close, NULL) AS ratio
    FROM (SELECT DISTINCT ticker_full, backup_save_path FROM data_backups) AS logged
    SEMI JOIN backup_files USING (backup_save_path)
    LEFT JOIN $backup_bars AS saved USING (backup_save_path)
    LEFT JOIN $deduplicated_bars AS live ON live.ticker_full = logged.ticker_full AND live.date = saved.date
)
SELECT ticker_full, backup_save_path, count(saved_date) AS backup_rows, count(live_date) AS matched,
       count(live_date) FILTER (saved_close IS DISTINCT FROM live_close) AS restated,
       min(ratio) AS min_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM paired
GROUP BY ALL

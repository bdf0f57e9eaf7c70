WITH chosen AS (
    SELECT ticker_full, arg_max(backup_save_path, (create_timestamp, backup_save_path)) AS backup_save_path
    FROM data_backups
    WHERE ticker_full NOT IN (SELECT ticker_full FROM historical_prices)
      AND backup_save_path IN (SELECT backup_save_path FROM $backup_audit WHERE status = 'ok')
    GROUP BY ticker_full
)
SELECT split_part(ticker_full, '.', 1) AS ticker, ticker_full, bar.* EXCLUDE (backup_save_path), backup_save_path
FROM chosen
JOIN $backup_bars AS bar USING (backup_save_path)

WITH csv_files AS (SELECT ticker_full AS file_id, content FROM archive_batches),
batches AS (
    SELECT split_part(ticker_full, '.', 1) AS ticker, ticker_full, bar.* EXCLUDE (file_id, trade_day)
    FROM $file_bars_with_days AS bar JOIN $missing_ranges ON ticker_full = file_id
    WHERE trade_day >= start_date AND trade_day < end_date
), stale AS (FROM batches SEMI JOIN historical_prices USING (ticker_full) WHERE dividends > 0)
FROM (FROM $stored_bars UNION ALL (FROM batches EXCEPT FROM $stored_bars)) ANTI JOIN stale USING (ticker_full)

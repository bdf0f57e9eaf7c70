WITH requests AS (
    SELECT DISTINCT ticker_full, start_date, end_date,
           if((ticker_full, start_date, end_date) IN (SELECT (ticker_full, start_date, end_date) FROM archive_batches),
              'archive', 'feed') AS source
    FROM $aligned_requests
    WHERE status = 'fetch'
), served AS (
    SELECT ticker_full, start_date, end_date, date, close FROM $archived_bars
    UNION ALL
    SELECT ticker_full, start_date, end_date, date, close
    FROM requests JOIN $normalised_feed USING (ticker_full)
    WHERE source = 'feed' AND trade_day >= start_date AND trade_day < end_date
)
SELECT ticker_full, start_date, end_date, source,
       count(date) AS bars, min(date) AS first_date, max(date) AS last_date, max(close) AS max_close
FROM requests LEFT JOIN served USING (ticker_full, start_date, end_date)
GROUP BY ALL

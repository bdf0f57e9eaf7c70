SELECT ticker_full, date_trunc('week', trade_day)::DATE AS week_start, count(*) AS bars,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
       ifnull(sum(volume), 0)::BIGINT AS volume, ifnull(sum(dividends), 0) AS dividends
FROM $latest_deliveries
GROUP BY ticker_full, week_start

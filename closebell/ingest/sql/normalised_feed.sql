WITH raw_rows AS (FROM provider_bars WHERE ticker_full IS NOT NULL)
SELECT split_part(ticker_full, '.', 1) AS ticker, ticker_full, instant AS date,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       volume,
       if(isfinite(dividends), dividends, NULL) AS dividends,
       if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits,
       trade_day, landed_at
FROM $dated_rows

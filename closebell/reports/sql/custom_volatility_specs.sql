WITH steps AS (
    SELECT spec_name, window_rows, ticker, ticker_full, date, close,
           row_number() OVER in_order AS bar_no, lag(close, lag_rows) OVER in_order AS was
    FROM $deduplicated_bars, volatility_specs
    WHERE lag_rows >= 1 AND window_rows >= 2
    WINDOW in_order AS (PARTITION BY spec_name, ticker ORDER BY date, ticker_full)
)
SELECT spec_name, ticker, ticker_full, date,
       sqrt(window_rows) * stddev_samp(if(close > 0 AND was > 0, ln(close / was), 0)) OVER (
           PARTITION BY spec_name, ticker ORDER BY bar_no ROWS window_rows - 1 PRECEDING
       ) AS volatility
FROM steps
QUALIFY bar_no >= window_rows AND close IS NOT NULL

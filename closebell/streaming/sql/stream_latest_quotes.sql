SELECT ticker_full, date, close, volume, lag(close) OVER in_order AS previous_close,
       (close / previous_close - 1) * 100 AS change_pct
FROM $latest_deliveries
WHERE volume > 0 AND close > 0
WINDOW in_order AS (PARTITION BY ticker_full ORDER BY date)
QUALIFY lead(date) OVER in_order IS NULL

FROM $stored_bars
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker_full, date
    ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC, dividends DESC, stock_splits DESC, ticker DESC
) = 1

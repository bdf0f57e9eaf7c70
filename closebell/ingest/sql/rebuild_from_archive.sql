SELECT * EXCLUDE (start_date, end_date), count(*) OVER (PARTITION BY ticker_full, date) AS versions
FROM $archived_bars
QUALIFY row_number() OVER (
    PARTITION BY ticker_full, date
    ORDER BY saved_at DESC, volume DESC, close DESC, open DESC, high DESC, low DESC, dividends DESC, stock_splits DESC
) = 1
